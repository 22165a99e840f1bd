"""An incremental fact table that merges new lots, stops and standards without rereading earlier input."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit

from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import block_pushdown, materialize, run_concurrently, scratch
from taktline.functions.text import quote_literal, squeezed
from taktline.incremental.tables import DerivedColumns, MergedTable
from taktline.operators.cleaning import (
    parse_and_filter_lots,
    parse_and_filter_stops,
    with_lot_keys,
)
from taktline.operators.downtime import aggregate_downtime
from taktline.operators.facts import FACT_COLUMNS, downtime_to_hours, production_facts
from taktline.operators.keys import with_injection_key
from taktline.operators.lots import FACT_GRAIN, aggregate_lots, merge_lot_totals
from taktline.operators.standards import dedupe_standards, add_standard_keys
from taktline.sources.tabs import LOT_MEASURES

_STORED_SCHEMA = """
    day date, machine string, part_spelling string, part_code string, production_key string,
    qty double, net_s double, process_s double, planned_stops double, unplanned_stops double,
    short_stops double, setup double, stop_h double, standard_key string,
    gph string, mul string, divisor string, part_name string, injection_key string,
    n_lots bigint, uncapped_process_s double, stop_s double, change string, delivery bigint
"""
_KEY_COLUMNS = ("part_code", "production_key", "standard_key", "injection_key")

# Columns compared for change detection.
_COMPARED_MEASURES = ("qty", "net_s", "process_s", "stop_h")
_COMPARED_LABELS = ("gph", "mul", "part_name")
_TOLERANCE = 1e-6


class FactStore:
    """The fact table in ``<folder>/facts``.

    Each fact stores its uncapped, unrounded totals alongside its measures, and rows with a null machine hold stops
    that have no matching lot yet. The result therefore equals a full recompute, regardless of how the input was
    split into deliveries. Facts are bucketed by the alphanumeric characters of machine and part, which are the same
    in the production key and the standard key, so a new standard affects a single bucket.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: PlantConfig = DEFAULT_CONFIG
    ):
        self._spark = spark
        self._folder = folder
        self._config = config
        machine_part_sql = f"translate(substr(production_key, 12), upper({quote_literal(config.standard_key_separator)}), '')"
        bucket_key = f"regexp_replace({machine_part_sql}, '[^A-Z0-9]', '')"
        derived = DerivedColumns(
            _KEY_COLUMNS,
            partial(_with_keys, config=config),
            known="machine IS NOT NULL",
        )
        self._facts = MergedTable(
            spark,
            f"{folder}/facts",
            _STORED_SCHEMA,
            bucket_key,
            config=config,
            derived=derived,
        )

    def is_empty(self) -> bool:
        """Return True if nothing has been merged yet."""
        return self._facts.journal.last_delivery() < 0

    def read(self) -> DataFrame:
        """Return the stored facts."""
        return self._facts.read().filter("machine IS NOT NULL").select(*FACT_COLUMNS)

    def changes(self) -> DataFrame:
        """Return the stored facts, each marked as ``inserted``, ``updated`` or ``unchanged`` by the latest merge."""
        change_sql = f"if(delivery = {self._facts.journal.last_delivery()}, change, 'unchanged') AS change"
        facts = self._facts.read().filter("machine IS NOT NULL")
        return facts.selectExpr(
            *FACT_GRAIN, *_COMPARED_MEASURES, *_COMPARED_LABELS, change_sql
        )

    def merge(self, lots: DataFrame, stops: DataFrame, standards: DataFrame) -> None:
        """Merge raw rows into the table, skipping any whose ``row_seq`` has already been merged.

        The merge state (bitmaps with one bit per merged row, and the first standard per key) alternates between two
        folders. New state takes effect only once the facts are committed, so an interrupted merge has no effect.
        """
        delivery_id = self._facts.journal.finish() + 1
        config = self._config
        bitmaps = _build_row_bitmaps(lots=lots, stops=stops)
        first_standards = dedupe_standards(add_standard_keys(standards, config))
        if delivery_id > 0:
            prev_bitmaps = self._kept("receipts", delivery_id - 1, bitmaps)
            prev_standards = self._kept("standards", delivery_id - 1, first_standards)
            lots = _filter_unmerged_rows(lots, prev_bitmaps.filter("tab = 'lots'"))
            stops = _filter_unmerged_rows(stops, prev_bitmaps.filter("tab = 'stops'"))
            bitmaps = bitmaps.union(prev_bitmaps)
            first_standards = dedupe_standards(first_standards.union(prev_standards))
        bitmaps = bitmaps.groupBy("tab", "block").agg(bit_or("bits").alias("bits"))
        new_totals = _aggregate_totals(
            parse_and_filter_lots(lots, config),
            parse_and_filter_stops(stops, config),
            config,
        )
        with scratch():
            affected_rows, first_standards, _ = run_concurrently(
                self._spark,
                partial(materialize, new_totals),
                partial(self._keep, "standards", delivery_id, first_standards),
                partial(self._keep, "receipts", delivery_id, bitmaps),
            )
            combine = partial(
                self._combine, affected_rows, first_standards, delivery_id
            )
            if delivery_id > 0:
                new_standards = first_standards.join(
                    prev_standards, ["standard_key", "row_seq"], "anti"
                )
                affected_rows = affected_rows.select("day", "production_key").union(
                    self._rated_by(new_standards)
                )
            self._facts.merge(affected_rows, combine, delivery_id)

    def merge_batch(
        self, batch_id: int, lots: DataFrame, stops: DataFrame, standards: DataFrame
    ) -> None:
        """Merge one micro-batch of valid lots and stops, enriched with static, deduplicated standards.

        A stream never replays a row under a different batch ID, so no row bitmaps are stored. A store
        must therefore be loaded either by a stream or by :meth:`merge`, never both.
        """
        with scratch():
            new_totals = materialize(_aggregate_totals(lots, stops, self._config))
            self._facts.merge(
                new_totals,
                partial(self._combine, new_totals, standards, batch_id),
                batch_id,
            )

    def _keep(self, name: str, delivery_id: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self._folder}/{name}_{delivery_id % 2}")
        return self._kept(name, delivery_id, df)

    def _kept(self, name: str, delivery_id: int, template_df: DataFrame) -> DataFrame:
        return self._spark.read.schema(template_df.schema).parquet(
            f"{self._folder}/{name}_{delivery_id % 2}"
        )

    def _rated_by(self, standards: DataFrame) -> DataFrame:
        """Return the day and production key of the stored facts that match any of ``standards``."""
        lookup_keys = standards.selectExpr(
            "concat('0000-00-00_', standard_key) AS production_key"
        )
        matched_facts = self._facts.in_buckets_of(lookup_keys).join(
            standards, "standard_key", "semi"
        )
        return matched_facts.select("day", "production_key")

    def _combine(
        self,
        new_totals: DataFrame,
        standards: DataFrame,
        delivery_id: int,
        stored_rows: DataFrame,
    ) -> DataFrame:
        """Recompute the affected partitions from their ``stored_rows`` and ``new_totals``."""
        totals = block_pushdown(_merge_totals(new_totals, stored_rows))
        facts = production_facts(
            totals.filter("machine IS NOT NULL"), None, standards, self._config
        )
        # Re-derive the keys after the standards join to keep them out of its shuffle.
        merged = _with_keys(facts, self._config).unionByName(
            totals.filter("n_facts = 0"), allowMissingColumns=True
        )
        return _with_change_type(downtime_to_hours(merged)).withColumn(
            "delivery", lit(delivery_id).cast("long")
        )


def _with_keys(facts: DataFrame, config: PlantConfig) -> DataFrame:
    return with_injection_key(with_lot_keys(facts, config)).withColumn(
        "part_code", squeezed("part_spelling")
    )


def _merge_totals(new_totals: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Add new totals to stored ones in one shuffle, attaching each row's ``old`` values and its key's total ``stop_s``."""
    old_values_sql = f"if(machine IS NULL, NULL, struct({', '.join(_COMPARED_MEASURES + _COMPARED_LABELS)}))"
    prev_totals = stored_rows.withColumns(
        {"old": expr(old_values_sql), "process_s": col("uncapped_process_s")}
    )
    prev_totals = prev_totals.select(*new_totals.columns, "old").withColumnRenamed(
        "stop_s", "stored_s"
    )
    combined = new_totals.unionByName(
        prev_totals, allowMissingColumns=True
    ).repartition("production_key")
    extra_aggs = [
        F.max("old").alias("old"),
        F.max("stored_s").alias("stored_s"),
        F.sum("stop_s").alias("new_s"),
    ]
    # Every spelling variant of a key stores the key's total downtime, so take the max rather than the sum.
    stored_s, new_s, n_facts = (
        f"{agg} OVER (PARTITION BY production_key)"
        for agg in ("max(stored_s)", "sum(new_s)", "count(machine)")
    )
    return merge_lot_totals(combined, ["production_key"], extra_aggs).selectExpr(
        "*",
        f"coalesce({stored_s} + {new_s}, {stored_s}, {new_s}) AS stop_s",
        f"{n_facts} AS n_facts",
    )


def _aggregate_totals(
    lots: DataFrame, stops: DataFrame, config: PlantConfig
) -> DataFrame:
    """Aggregate valid lots and stops and union the results. Stop totals have a null machine."""
    lot_totals = with_lot_keys(aggregate_lots(lots), config).select(
        *FACT_GRAIN, "production_key", "n_lots", *LOT_MEASURES
    )
    return lot_totals.unionByName(
        aggregate_downtime(stops, by=["day"]), allowMissingColumns=True
    )


def _build_row_bitmaps(**tabs: DataFrame) -> DataFrame:
    bitmap_exprs = (
        "shiftright(row_seq, 6) AS block",
        "shiftleft(1L, int(row_seq & 63)) AS bits",
    )
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS tab", *bitmap_exprs) for name, df in tabs.items()),
    )


def _filter_unmerged_rows(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    return df.join(
        bitmaps,
        expr("block = shiftright(row_seq, 6) AND getbit(bits, int(row_seq & 63)) = 1"),
        "anti",
    )


def _with_change_type(df: DataFrame) -> DataFrame:
    measure_changes = [
        f"abs({name} - old.{name}) > {_TOLERANCE}" for name in _COMPARED_MEASURES
    ]
    label_changes = [f"{name} IS DISTINCT FROM old.{name}" for name in _COMPARED_LABELS]
    return df.selectExpr(
        "*",
        f"""CASE WHEN old IS NULL THEN 'inserted'
                 WHEN {" OR ".join(measure_changes + label_changes)} THEN 'updated'
                 ELSE 'unchanged' END AS change""",
    )
