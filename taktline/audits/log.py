"""Checks of the manually entered injection log against sensor data and the standards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from taktline.algorithms.similarity import find_nearest_matches
from taktline.execution import block_pushdown, skew_safe_join, materialize
from taktline.functions.dates import parse_strict_date
from taktline.functions.text import folded, squeezed
from taktline.operators.cleaning import canonicalize_machines
from taktline.operators.keys import with_injection_key


def reconcile_with_sensors(
    log: DataFrame, facts: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Reconcile log and sensor quantities per injection key, with a tolerance of 10% of the sensor quantity.

    Injection machines are those listed in ``aliases``. ``overcounted_qty`` is the quantity that
    reports overcount because multiple facts share the key.
    """
    injectors = aliases.select(squeezed("machine").alias("injector"))
    sensor_output = (
        facts.withColumn("injector", squeezed("machine"))
        .join(injectors, "injector", "semi")
        .filter("part_name IS NOT NULL")
        .selectExpr("injection_key", "day", "double(NULL) AS log_qty", "qty")
    )
    combined = log.selectExpr(
        "injection_key", "day", "log_qty", "double(NULL) AS qty"
    ).union(sensor_output)
    key_totals = combined.groupBy("injection_key").agg(
        F.min("day").alias("day"),
        F.max("log_qty").alias("log_qty"),
        F.sum("qty").alias("sensor_qty"),
        count("qty").alias("n_facts"),
    )
    return key_totals.selectExpr(
        "*",
        "log_qty - sensor_qty AS difference",
        """CASE WHEN sensor_qty IS NULL THEN 'log_only'
                WHEN log_qty IS NULL THEN 'sensor_only'
                WHEN 10 * abs(log_qty - sensor_qty) <= sensor_qty THEN 'agree'
                ELSE 'differ' END AS status""",
        "if(n_facts > 1, nvl(log_qty, 0D) * (n_facts - 1), 0D) AS overcounted_qty",
    )


def find_counter_mismatches(entries: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return log entries with inconsistent counters, one row per violated rule.

    Pieces should equal shots times cavities, and good pieces should equal pieces minus rejects. A
    rule is skipped if a counter used only for that check was left blank.
    """
    rules_sql = """stack(2,
        'shots_times_cavities', shots != 0 AND cavities != 0, shots * cavities, log_qty,
        'pieces_less_rejects', log_qty_real != 0, log_qty - log_rejects, log_qty_real)"""
    checks = entries.selectExpr(
        "row_seq", "day", "machine", f"{rules_sql} AS (rule, applies, expected, logged)"
    )
    violations = checks.filter(f"applies AND abs(logged - expected) > {tolerance}")
    return violations.selectExpr(
        "* EXCEPT (applies)", "logged - expected AS difference"
    )


def find_ambiguous_dates(
    raw_log: DataFrame, aliases: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return entries whose day-first and month-first dates differ, flagging which date matches sensor data."""
    parsed = raw_log.withColumns(
        {
            "day_first": parse_strict_date("day_text", "d/M/yyyy"),
            "month_first": parse_strict_date("day_text", "M/d/yyyy"),
        }
    )
    ambiguous = block_pushdown(parsed, "day_first", "month_first").filter(
        "day_first IS DISTINCT FROM month_first"
    )
    candidate_dates = canonicalize_machines(
        ambiguous.fillna("", ["part_name"]), aliases
    ).selectExpr("*", "explode(array_compact(array(day_first, month_first))) AS day")
    sensor_keys = (
        facts.filter("part_name IS NOT NULL")
        .selectExpr("injection_key", "true AS is_sensed")
        .distinct()
    )
    return (
        skew_safe_join(
            with_injection_key(candidate_dates), sensor_keys, "injection_key", "left"
        )
        .groupBy("row_seq", "day_first", "month_first")
        .agg(
            expr("""CASE WHEN month_first IS NULL THEN 'dropped'
                        WHEN day_first IS NULL THEN 'month_first_only'
                        ELSE 'moved' END AS effect"""),
            expr("count_if(is_sensed AND day = day_first) > 0 AS day_first_matches"),
            expr(
                "count_if(is_sensed AND day = month_first) > 0 AS month_first_matches"
            ),
        )
    )


def suggest_part_names(entries: DataFrame, standard_rows: DataFrame) -> DataFrame:
    """For each logged part name missing from a machine's standards, suggest the nearest within edit distance 2."""
    key_columns = (
        folded("machine").alias("machine_key"),
        squeezed("part_name").alias("name"),
    )
    known_names = block_pushdown(standard_rows.select(*key_columns).distinct()).filter(
        "name != ''"
    )
    logged_names = block_pushdown(
        entries.groupBy(*key_columns).agg(count("*").alias("n_entries"))
    ).filter("name != ''")
    unmatched_names = materialize(
        logged_names.join(known_names, ["machine_key", "name"], "anti")
    )
    candidates = skew_safe_join(
        known_names,
        unmatched_names.select("machine_key").distinct(),
        "machine_key",
        "semi",
    )
    nearest_matches = find_nearest_matches(
        unmatched_names, candidates, "machine_key", "name"
    )
    return unmatched_names.join(
        nearest_matches, ["machine_key", "name"], "left"
    ).selectExpr(
        "machine_key",
        "name AS typed_name",
        "n_entries",
        "candidate AS suggested_name",
        "distance",
    )
