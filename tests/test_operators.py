"""Boundary and edge-case tests for individual operators and analytics, using small inputs."""

from datetime import date, datetime

import pytest

from taktline.analytics import downtime, oee, timeline
from taktline.operators.cleaning import (
    canonicalize_machines,
    validate_lots,
    validate_stops,
    parse_and_filter_log_entries,
    parse_and_filter_stops,
)
from taktline.operators.downtime import aggregate_downtime_by_reason
from taktline.operators.injection import collect_operators
from taktline.operators.keys import (
    with_injection_key,
    with_production_key,
    with_standard_key,
)
from taktline.operators.oee import restrict_to_roster
from taktline.operators.standards import (
    dedupe_standards,
    add_standard_keys,
    select_standard_revisions,
    standard_versions,
)
from tests.messy_plant import NO_BREAK, ZERO_WIDTH
from tests.support import assert_rows_equal, create_table_df, collect_rows, create_df

DAY = date(2024, 1, 5)


def collect_in_sheet_order(df, column):
    return [value for _, value in sorted(collect_rows(df, "row_seq", column))]


@pytest.fixture
def stops_of(spark):
    """Return a factory that builds one machine's valid stops from (start, seconds, part, reason) tuples."""

    def build_stops(*stops):
        records = (
            dict(zip(["started", "stop_s", "part_code", "reason"], stop, strict=False))
            for stop in stops
        )
        return parse_and_filter_stops(
            create_table_df(
                spark, "stops", [{"machine": "B 1", **record} for record in records]
            )
        )

    return build_stops


def test_lot_status_is_first_failed_validation_rule(spark):
    lots = [
        ("x", "", "", "0", "0"),
        ("x", "", "", "1", "1,5"),
        ("x", "", "", "1", "1"),
        ("5/1/2024", "", "", "1", "1"),
    ]
    statuses = collect_in_sheet_order(
        validate_lots(create_table_df(spark, "lots", lots)), "status"
    )
    assert statuses == ["no_quantity", "no_net_time", "undated", "kept"]


def test_only_stops_at_or_over_the_limit_are_too_long(spark):
    stops = [
        ("5/1/2024", "B 1", "P1", seconds)
        for seconds in ("23399.9", "23400", "0", "-5")
    ]
    assert collect_in_sheet_order(
        validate_stops(create_table_df(spark, "stops", stops)), "status"
    ) == ["kept", "too_long", "kept", "kept"]


def test_aliases_apply_once_and_only_to_exact_names(spark):
    aliases = create_table_df(
        spark, "machine_aliases", [("INYECTORA 1", "INY 1"), ("INY 1", "INY 9")]
    )
    log = create_table_df(
        spark,
        "injection_log",
        [("", name) for name in (" INYECTORA 1 ", "inyectora 1", "INYECTORA 6", None)],
    )
    assert collect_in_sheet_order(canonicalize_machines(log, aliases), "machine") == [
        "INY 1",
        "inyectora 1",
        "INYECTORA 6",
        "",
    ]


def test_join_keys_apply_different_normalization_rules(spark):
    part_code = f"p {NO_BREAK}1{ZERO_WIDTH}"
    rows = [
        (DAY, " b 1", part_code, "Tapa Roja "),
        (None, None, None, "Tapa"),
        (DAY, "B 1", "P1", None),
    ]
    df = create_df(spark, "day machine part_code part_name", rows)
    keyed_df = with_injection_key(with_standard_key(with_production_key(df)))
    assert_rows_equal(
        collect_rows(keyed_df, "production_key", "standard_key", "injection_key"),
        [
            (
                f"2024-01-05_B1_P{NO_BREAK}1{ZERO_WIDTH}",
                "B1P1",
                "2024-01-05_b1_TapaRoja",
            ),
            (None, "", None),
            ("2024-01-05_B1_P1", "B1P1", None),
        ],
    )


def test_roster_names_must_match_exactly(spark):
    df = create_df(spark, "machine", [("B 1",), ("B1",), ("b 1",), ("INY 1",)])
    assert collect_rows(
        restrict_to_roster(df, create_table_df(spark, "roster", [("B 1", "B", 5)]))
    ) == [("B 1", "B", 5)]


def test_reason_grouping_is_case_sensitive_and_merges_blank_and_null(stops_of):
    stops = stops_of(
        *(
            ("5/1/2024", "10", "P1", reason)
            for reason in ("Ajuste", "Ajuste ", "ajuste", " ", None)
        )
    )
    result = collect_rows(
        aggregate_downtime_by_reason(stops), "reason", "reason_s", "key_s"
    )
    assert_rows_equal(result, [("Ajuste", 20, 50), ("ajuste", 10, 50), ("", 20, 50)])


def test_dedupe_standards_keeps_entire_first_row_even_if_blank(spark):
    standards = create_table_df(
        spark, "standards", [("B 1", "P1", None, ""), ("b1", "p1", "Base", "100")]
    )
    assert collect_rows(
        dedupe_standards(add_standard_keys(standards)), "part_name", "gph", "n_rows"
    ) == [("", "", 2)]


def test_reverted_values_create_new_version_but_consecutive_duplicates_do_not(spark):
    standards = create_table_df(
        spark,
        "standards",
        [("B 1", "P1", "Base", gph) for gph in ("2", "2,0", "3", "2")],
    )
    versions = standard_versions(
        select_standard_revisions(add_standard_keys(standards))
    )
    expected = [(1, 1, False), (2, 3, False), (3, 4, True)]
    assert (
        sorted(collect_rows(versions, "version_no", "row_seq", "is_current"))
        == expected
    )


def test_operators_are_listed_in_sheet_order_regardless_of_partitioning(spark):
    entry = {"day_text": "5/1/2024", "machine": "INY 2", "part_name": "Tapa"}
    operator_ids = ("op9", None, "op1", "op9", "", " op1")
    log = create_table_df(
        spark,
        "injection_log",
        [entry | {"operator_id": operator_id} for operator_id in operator_ids],
    )
    entries = parse_and_filter_log_entries(
        log.repartition(5), create_table_df(spark, "machine_aliases", [])
    )
    assert collect_rows(collect_operators(entries), "operator_ids") == [
        (["op9", "", "op1", " op1"],)
    ]


def test_contiguous_stops_merge_into_one_episode_across_midnight(stops_of):
    stops = stops_of(
        ("5/1/2024 23:59", "59.5", "P1", "a"),
        ("6/1/2024", "60", "P2", "b"),
        ("6/1/2024 0:01:01", "5"),
    )
    assert sorted(
        collect_rows(
            timeline.merge_stops_into_episodes(stops),
            "started_at",
            "episode_s",
            "reported_s",
            "main_reason",
        )
    ) == [
        (datetime(2024, 1, 5, 23, 59), 120, 119.5, "b"),
        (datetime(2024, 1, 6, 0, 1, 1), 5, 5, ""),
    ]


def test_back_to_back_stops_are_not_concurrent(spark):
    stops = [
        ("5/1/2024 8:00", "B 1", "", "60"),
        ("5/1/2024 8:00", "B 1", "", "30"),
        ("5/1/2024 8:01", "B 2", "", "60"),
    ]
    peaks = timeline.compute_peak_concurrency(
        parse_and_filter_stops(create_table_df(spark, "stops", stops))
    )
    assert collect_rows(peaks) == [(DAY, 1, datetime(2024, 1, 5, 8), 120, 120)]


def test_30_minute_transition_window_is_inclusive_and_spans_midnight(stops_of):
    stops = stops_of(
        ("5/1/2024 23:30", "1", "", "a"),
        ("6/1/2024", "1", "", "b"),
        ("6/1/2024 0:30:01", "1", "", "c"),
    )
    assert collect_rows(downtime.count_reason_transitions(stops)) == [
        ("A", "B", 1, 1, 1800, 1, 1)
    ]


def test_changeover_window_ends_after_one_hour_or_at_next_changeover(stops_of):
    stop_rows = [
        ("8:00", "1", "P1"),
        ("9:00", "2", "P2"),
        ("9:59:59", "4", "P2"),
        ("10:00", "8", "P2"),
    ]
    stop_rows += [("11:00", "-16", "P1"), ("11:00", "32", "P2")]
    costs = downtime.compute_changeover_costs(
        stops_of(*((f"5/1/2024 {time}", *rest) for time, *rest in stop_rows))
    )
    assert sorted(collect_rows(costs)) == [
        ("P1", "P2", 2, 1, 38, 19, 32),
        ("P2", "P1", 1, 1, 0, 0, 0),
    ]


def test_drift_score_resets_after_alarm(spark):
    oee_values = [1.4, 0.6, 0.45, 0.45, 0.45, 0.9]
    rows = [
        ("B 1", date(2024, 1, day), value, 1, 1)
        for day, value in enumerate(oee_values, start=1)
    ]
    machine_days = create_df(spark, "machine day oee gph mul", rows)
    scores = sorted(
        collect_rows(
            oee.detect_oee_drift(machine_days, baseline_days=2),
            "day",
            "score",
            "alarm",
            "n_alarms",
        )
    )
    expected = [(0.3, False, 0), (0.6, True, 1), (0.3, False, 1), (0.15, False, 1)]
    assert [row[1:] for row in scores] == [pytest.approx(row) for row in expected]
