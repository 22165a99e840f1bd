"""Tests for writing, overwriting and recovering published outputs."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from taktline.operators.downtime import TooManyReasonsError, build_reason_column_names
from taktline.operators.facts import FACT_COLUMNS
from taktline.plans import facts, publishing
from taktline.sinks import sheets
from taktline.sources.tabs import MissingColumnsError
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    deliver,
    collect_rows,
    write_input_tables,
)
from tests.tiny_plant import TABLES, EXPECTED_TWO_DAY_REPORT


def test_colliding_reason_columns_get_deterministic_names():
    reasons = ["ajuste", "AJUSTE", "Ajuste", "ajuste__2", ""]
    assert (
        build_reason_column_names(reasons)
        == build_reason_column_names(reversed(reasons))
        == {
            "": "parada_",
            "AJUSTE": "parada_AJUSTE",
            "Ajuste": "parada_Ajuste__3",
            "ajuste": "parada_ajuste__4",
            "ajuste__2": "parada_ajuste__2",
        }
    )


def test_exceeding_pivot_limit_fails_refresh_after_both_reports_are_published(
    spark, tiny_plant, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "3")
    with pytest.raises(TooManyReasonsError, match="pivotMaxValues"):
        publishing.scheduled_full_refresh(session, tiny_plant, f"{tmp_path}/limited")
    publishing.scheduled_full_refresh(spark, tiny_plant, f"{tmp_path}/whole")
    assert not (tmp_path / "limited" / "facts").exists()
    for report in ("family_reports", "weekly_summary"):
        assert_rows_equal(
            *(
                collect_rows(spark.read.parquet(f"{tmp_path}/{run}/{report}"))
                for run in ("limited", "whole")
            )
        )


def test_stops_without_reason_column_produce_no_pivot_columns(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        **TABLES
        | {"stops": make_arrow_table("stops", TABLES["stops"]).drop_columns("reason")},
    )
    assert (
        publishing.write_fact_snapshot(spark, input_dir, f"{tmp_path}/out").collect()
        == []
    )
    snapshot = spark.read.parquet(f"{tmp_path}/out/facts")
    assert (
        snapshot.columns == list(FACT_COLUMNS)
        and not snapshot.filter("stop_h > 0").isEmpty()
    )
    assert facts.pivot_downtime_reasons(spark, input_dir).columns == ["production_key"]


def test_pre_pivoted_columns_add_to_reason_downtime_but_not_to_total(spark, tmp_path):
    stops = make_arrow_table(
        "stops",
        [("2/1/2024", "B 1", "P1", "3600", reason) for reason in ("Molde", "Ajuste")],
    )
    stops = stops.append_column("parada_Molde", [["900", "x"]]).append_column(
        "parada_Sin luz.", [[None, 1800]]
    )
    input_dir = write_input_tables(
        tmp_path, lots=[("2/1/2024", "B 1", "P1", "5", "60")], stops=stops
    )
    rows = collect_rows(
        publishing.write_fact_snapshot(spark, input_dir), "reason", "reason_h", "stop_h"
    )
    assert sorted(rows) == [("Ajuste", 1, 2), ("Molde", 1.25, 2), ("Sin luz.", 0.5, 2)]


def test_snapshot_overwrites_previous_rows_and_schema(
    spark, messy_plant, tiny_plant, tmp_path
):
    publishing.write_fact_snapshot(spark, messy_plant, str(tmp_path))
    publishing.write_fact_snapshot(spark, tiny_plant, str(tmp_path))
    snapshot = spark.read.option("mergeSchema", True).parquet(f"{tmp_path}/facts")
    # Limpieza has no matching lot, so its column is all zeros. Apagada exceeds the stop duration limit and is excluded.
    assert snapshot.columns == [
        *FACT_COLUMNS,
        "parada_Ajuste",
        "parada_Limpieza",
        "parada_Material",
        "parada_Molde",
    ]
    assert collect_rows(
        snapshot.selectExpr("count(*)", "sum(parada_Ajuste)", "max(parada_Limpieza)")
    ) == [(10, 2.5, 0)]


def test_csv_snapshot_matches_parquet_columns_and_string_values(
    spark, messy_plant, tmp_path
):
    publishing.write_fact_snapshot(spark, messy_plant, str(tmp_path), file_format="csv")
    snapshot = spark.read.parquet(f"{tmp_path}/facts")
    records = []
    for path in Path(tmp_path, "facts.csv").glob("*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            header, *lines = csv.reader(file)
        assert header == snapshot.columns
        records += lines
    assert_rows_equal(
        (record[1:3] for record in records),
        collect_rows(snapshot, "machine", "part_spelling"),
    )


def test_family_without_machines_keeps_existing_partition(spark, tiny_plant, tmp_path):
    output_dir = str(tmp_path / "out")
    before = collect_rows(
        publishing.write_family_reports(spark, tiny_plant, output_dir)
    )
    reduced_input_dir = write_input_tables(
        tmp_path / "in", **TABLES | {"roster": [("B 2", "B", 1)]}
    )
    after = collect_rows(
        publishing.write_family_reports(spark, reduced_input_dir, output_dir)
    )
    assert_rows_equal(
        (row for row in after if row[0] != "B"),
        (row for row in before if row[0] != "B"),
    )
    assert sorted(row[1] for row in after if row[0] == "B") == list(range(1, 14))


def test_family_csv_matches_report_layout(spark, tiny_plant, tmp_path):
    report = publishing.write_family_reports(
        spark, tiny_plant, str(tmp_path), file_format="csv"
    )
    (path,) = Path(tmp_path, "family_reports", "family=H1").glob("*.csv")
    header, *lines = csv.reader(path.read_text(encoding="utf-8").splitlines())
    assert header == ["row_no", "label", "day_1", "day_2"]
    assert lines[:2] == [
        ["1", "--- H1 ---", "", ""],
        ["2", "Métrica", "29/01 (L)", "30/01 (M)"],
    ]
    assert [line[3] for line in lines[2:]] == [
        *EXPECTED_TWO_DAY_REPORT["H1"][1].split(),
        "",
        "",
    ]
    assert_rows_equal(
        collect_rows(report.filter("family = 'H1'")),
        (("H1", int(line[0]), *line[1:]) for line in lines),
    )


def test_summary_rows_are_sorted_across_part_files(scattered, tiny_plant, tmp_path):
    publishing.write_weekly_summary(scattered, tiny_plant, str(tmp_path))
    files = sorted(Path(tmp_path, "weekly_summary").glob("*.parquet"))
    assert len(files) > 1
    assert [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(1, 235))


def test_refresh_validates_every_table_schema_before_writing(spark, tmp_path):
    log = make_arrow_table("injection_log", TABLES["injection_log"]).drop_columns(
        "part_name"
    )
    input_dir = write_input_tables(tmp_path / "in", **TABLES | {"injection_log": log})
    with pytest.raises(MissingColumnsError, match="part_name"):
        publishing.scheduled_full_refresh(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_refresh_validates_every_file_schema_before_writing(spark, tmp_path):
    input_dir = write_input_tables(tmp_path / "in", **TABLES)
    deliver(
        input_dir,
        "lots",
        make_arrow_table("lots", TABLES["lots"]).rename_columns({"qty": "pieces"}),
    )
    with pytest.raises(MissingColumnsError, match=r"part-001\.parquet.* qty$"):
        publishing.scheduled_full_refresh(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_refresh_requires_run_time(spark, tmp_path):
    with pytest.raises(ValueError, match="run_at"):
        publishing.scheduled_full_refresh(spark, write_input_tables(tmp_path))


def test_refresh_fails_on_write_error_and_recovers_on_rerun(
    spark, tiny_plant, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(sheets, "write_weekly_summary", raise_disk_full)
        publishing.scheduled_full_refresh(spark, tiny_plant, str(tmp_path))

    report_days = (date(2024, 1, 29), date(2024, 1, 30))
    tuesday = date(2024, 1, 30)
    assert_rows_equal(
        collect_rows(
            publishing.scheduled_full_refresh(spark, tiny_plant, str(tmp_path))
        ),
        [
            ("facts", "LOT_FAL", 10, 6, date(2024, 1, 27), tuesday, 3504, 0),
            ("family", "INYECCION", 52, 4, *report_days, 2180, 40),
            ("family", "B", 65, 5, *report_days, 1080, 76),
            ("family", "AC", 91, 7, *report_days, 1205, 98),
            ("family", "H1", 13, 1, *report_days, 100, 4),
            ("family", "Extrusora", 13, 1, *report_days, 0, 18),
            (
                "summary",
                "Resumen Semanal",
                234,
                18,
                date(2024, 1, 24),
                tuesday,
                4365,
                756,
            ),
        ],
    )
