"""Tests for facts and reports against hand-calculated values, and for the effect of each config option."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest

from taktline import Plant, PlantConfig
from taktline.operators.calendar import get_report_window
from taktline.operators.layout import METRICS, format_metrics
from taktline.plans import audits, facts, reports
from tests.support import (
    assert_rows_equal,
    create_table_df,
    collect_rows,
    run_reference_sql,
    write_input_tables,
)
from tests.tiny_plant import TABLES, EXPECTED_TWO_DAY_REPORT, UNKNOWN_CELL

MONDAY = date(2024, 1, 29)
TUESDAY = date(2024, 1, 30)
EXPECTED_CELLS = {
    (machine, day): text
    for machine, texts in EXPECTED_TWO_DAY_REPORT.items()
    for day, text in zip((MONDAY, TUESDAY), texts, strict=True)
}
EXPECTED_RUNNING_CELLS = {
    cell: text
    for cell, text in EXPECTED_CELLS.items()
    if text.split()[6] not in ("-", "0.00")
}


def summarize_report(report):
    """Return the report's machine-day count and its formatted metrics by (machine, day), omitting unknown cells."""
    rows = collect_rows(format_metrics(report), "machine", "day", *METRICS)
    formatted_cells = {
        (machine, day): " ".join(metrics) for machine, day, *metrics in rows
    }
    return len(rows), {
        cell: text for cell, text in formatted_cells.items() if text != UNKNOWN_CELL
    }


def create_plant(spark, config, **tables):
    return Plant(
        lambda name: create_table_df(spark, name, {**TABLES, **tables}[name]), config
    )


def test_two_day_reports(spark, tiny_plant):
    combined_report = reports.daily_sensor_oee(spark, tiny_plant).union(
        reports.daily_injector_oee(spark, tiny_plant)
    )
    assert summarize_report(combined_report) == (18 * 2, EXPECTED_CELLS)


def test_summary_shows_only_running_days(spark, tiny_plant):
    assert summarize_report(reports.weekly_oee_summary(spark, tiny_plant)) == (
        18 * 5,
        EXPECTED_RUNNING_CELLS,
    )


def test_compat_summary_has_zero_availability_and_injector_output(spark, tiny_plant):
    _, formatted_cells = summarize_report(
        reports.weekly_oee_summary_compat(spark, tiny_plant)
    )
    assert formatted_cells.keys() == EXPECTED_RUNNING_CELLS.keys()
    assert (
        formatted_cells["B 1", MONDAY]
        == "0.00% 0.00% 100.00% 90.00% 0 1080 6.00 0.75 2.25"
    )
    assert (
        formatted_cells["INY 2", TUESDAY]
        == "0.00% 0.00% 100.00% 0.00% 0 0 5.00 0.12 3.88"
    )


def test_machines_seen_only_outside_the_window_are_idle_not_unknown(spark, tiny_plant):
    report = reports.daily_sensor_oee(
        spark, tiny_plant, run_at=datetime(2024, 1, 29, 12)
    )
    expected = [
        (machine, date(2024, 1, day), 0.0, None)
        for machine in ("B 1", "AC 1", "AC 2", "H1")
        for day in (25, 26)
    ]
    assert_rows_equal(
        collect_rows(report.filter("quality = 1"), "machine", "day", "oee", "net_h"),
        expected,
    )


@pytest.mark.parametrize(
    ("run_at", "days"),
    [
        (datetime(2024, 1, 29, 19, 59, 59), (25, 26)),
        (datetime(2024, 1, 29, 20), (26, 29)),
        (datetime(2024, 1, 30, 2, 30), (26, 29)),
        (datetime(2024, 1, 28, 22), (25, 26)),
        (datetime(2024, 1, 30, 4, 59, tzinfo=ZoneInfo("Asia/Tokyo")), (25, 26)),
    ],
)
def test_report_window_rolls_over_at_5pm_local_time(spark, run_at, days):
    assert get_report_window(spark, run_at, 2).days == [
        date(2024, 1, day) for day in days
    ]


def test_report_window_uses_configured_time_zone_and_close_hour(spark):
    config = PlantConfig(time_zone="Asia/Tokyo", close_hour=6)
    window = get_report_window(spark, datetime(2024, 1, 28, 21), 3, config)
    assert window.labels == ["25/01 (J)", "26/01 (V)", "29/01 (L)"]


def test_first_attribute_value_skips_nulls_but_not_empty_strings(spark):
    entry = {"day_text": "30/1/2024", "machine": "INY 2", "part_name": "Tapa"}
    overrides = [
        {"row_seq": 3, "shift": "Tarde", "notes": "x"},
        {"row_seq": 1},
        {"row_seq": 2, "shift": ""},
    ]
    log = [entry | override for override in overrides]
    assert collect_rows(
        create_plant(spark, PlantConfig(), injection_log=log).log_totals,
        "shift",
        "notes",
    ) == [("", "x")]


def test_thresholds_are_configurable(spark):
    config = PlantConfig(
        min_net_s=10_799, max_stop_s=30_000, process_cap_s=27_000, shift_h=16
    )
    machine_days = create_plant(spark, config).machine_days()
    expected = [
        ("B 1", 0.8, 7.25, 2.75),
        ("AC 1", 4 / 3, 0, 6),
        ("INY 2", 0.8, 0.12, 10.88),
    ]
    assert_rows_equal(
        collect_rows(
            machine_days.filter("net_h > 0"),
            "machine",
            "availability",
            "stop_h",
            "remaining_h",
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("limit", "expected"), [(24, [(24,), (26 / 3600,)]), (None, [(24,), (26,)])]
)
def test_downtime_over_24_hours_is_interpreted_as_seconds(spark, limit, expected):
    lots = [(day, "B 1", "P1", "1", "60") for day in ("29/1/2024", "30/1/2024")]
    stops = [("29/1/2024", "B 1", "P1", "7200")] * 12 + [
        ("30/1/2024", "B 1", "P1", "7200")
    ] * 13
    plant = create_plant(
        spark,
        PlantConfig(seconds_above_h=limit),
        lots=lots,
        stops=stops,
        injection_log=[],
    )
    assert_rows_equal(collect_rows(plant.machine_days(), "stop_h"), expected)


@pytest.mark.parametrize(("separator", "name"), [("", "Aro"), ("|", "Eje")])
def test_separator_prevents_standard_key_collisions(spark, separator, name):
    standards = [
        ("AC 1", "05", "Aro", "1", "1", "1"),
        ("AC 10", "5", "Eje", "1", "1", "1"),
    ]
    config = PlantConfig(standard_key_separator=separator)
    plant = create_plant(
        spark,
        config,
        lots=[("30/1/2024", "AC 10", "5", "1", "60")],
        standards=standards,
    )
    assert collect_rows(plant.facts(downtime=False), "part_name") == [(name,)]


def test_month_first_key_format_rekeys_or_drops_log_entries(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        **TABLES
        | {
            "lots": [
                ("5/1/2024", "INY 2", "C7", "1", "3600"),
                ("1/5/2024", "INY 2", "C7", "1", "7200"),
            ],
            "injection_log": [
                ("05/01/2024", "INY 2", "Tapa Roja"),
                ("25/01/2024", "INY 2", "Tapa Roja"),
            ],
        },
    )
    config = PlantConfig(log_key_date_forms=("M/d/yyyy",))
    log = facts.consolidate_log(spark, input_dir, config)
    assert collect_rows(log, "injection_key", "day") == [
        ("2024-05-01_INY2_TapaRoja", date(2024, 1, 5))
    ]
    summary = reports.weekly_oee_summary(
        spark, input_dir, datetime(2024, 1, 5, 21), config
    )
    assert collect_rows(summary.filter("net_h > 0"), "machine", "day", "net_h") == [
        ("INY 2", date(2024, 1, 5), 2.0)
    ]


def test_per_day_jobs_reject_month_first_key_format(spark, tiny_plant):
    with pytest.raises(ValueError, match="log_key_date_forms"):
        audits.late_data_restatements(
            spark, tiny_plant, PlantConfig(log_key_date_forms=("M/d/yyyy",))
        )


@pytest.mark.parametrize(
    "setting",
    [
        {"shift_h": "9"},
        {"max_stop_s": float("inf")},
        {"min_net_s": -1},
        {"daily_window": 0},
        {"close_hour": 25},
    ],
)
def test_invalid_config_values_are_rejected(setting):
    with pytest.raises(ValueError, match="must"):
        PlantConfig(**setting)


def test_pivot_has_a_zero_filled_column_for_every_reason(spark, messy_plant):
    wide_df = facts.pivot_downtime_reasons(spark, messy_plant)
    reasons = [field.metadata["reason"] for field in wide_df.schema.fields[1:]]
    long_df = run_reference_sql("aggregate_downtime", messy_plant)
    expected = long_df.pivot(
        index="production_key", columns="reason", values="reason_s"
    )
    assert set(reasons) >= set(expected.columns)
    assert all(name.isidentifier() for name in wide_df.columns)
    assert len({name.lower() for name in wide_df.columns}) == len(wide_df.columns)
    assert_rows_equal(
        collect_rows(wide_df),
        expected.reindex(columns=reasons).fillna(0.0).itertuples(),
    )
