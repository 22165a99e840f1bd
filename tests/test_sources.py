"""Tests for reading tables, exports and archived sheets. All input files and their defects are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from taktline import Plant
from taktline.operators.cleaning import (
    coerce_measures,
    parse_and_filter_lots,
    trim_text_columns,
)
from taktline.plans import facts, intake
from taktline.plans.catalog import JOBS
from taktline.sinks.quarantine import read_stores
from taktline.sources.tables import read_table, stream_table
from taktline.sources.tabs import LOTS, MissingColumnsError
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    deliver,
    collect_rows,
    write_input_tables,
)
from tests.tiny_plant import TABLES


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_error_lists_missing_required_columns(spark, tmp_path, read):
    input_dir = write_input_tables(
        tmp_path,
        lots=make_arrow_table("lots", TABLES["lots"]).drop_columns(
            ["qty", "net_s", "setup"]
        ),
    )
    with pytest.raises(MissingColumnsError, match="lots .* qty, net_s$"):
        read(spark, input_dir, "lots")


def test_optional_columns_may_be_absent(spark, tmp_path):
    lots = make_arrow_table("lots", TABLES["lots"][:1]).select(
        ["row_seq", *LOTS.required_names]
    )
    stops = make_arrow_table("stops", TABLES["stops"]).drop_columns("reason")
    result = facts.production_facts(
        spark, write_input_tables(tmp_path, lots=lots, stops=stops)
    )
    assert collect_rows(result, "qty", "process_s", "setup", "stop_h", "gph") == [
        (600, 0, 0, 0.75, None)
    ]


def test_error_identifies_file_missing_cells_column(spark, tmp_path):
    lines = make_arrow_table("sheet_lines", [(1, 1, ["a"]), (1, 2, None)])
    input_dir = write_input_tables(tmp_path, sheet_lines=lines)
    deliver(input_dir, "sheet_lines", lines)
    assert read_table(spark, input_dir, "sheet_lines").count() == 4
    deliver(input_dir, "sheet_lines", lines.drop_columns("cells"))
    with pytest.raises(MissingColumnsError, match=r"part-002\.parquet.* cells$"):
        read_table(spark, input_dir, "sheet_lines")


@pytest.mark.parametrize(
    "name",
    """upsert_production_facts merge_standard_history backfill_reports compact_deliveries late_data_restatements
    arrival_lag_profile repeated_rows_audit facts_with_standard_in_force with_report_cutoff""".split(),
)
def test_jobs_using_ingestion_time_require_loaded_at_in_every_file(
    spark, tmp_path_factory, side_by_side, name
):
    def check(name):
        input_dir = write_input_tables(tmp_path_factory.mktemp(name), **TABLES)
        for table_name in ("lots", "standards"):
            deliver(
                input_dir,
                table_name,
                make_arrow_table(table_name, TABLES[table_name]).drop_columns(
                    "loaded_at"
                ),
            )
        with pytest.raises(
            MissingColumnsError, match=r"part-001\.parquet.* loaded_at$"
        ):
            JOBS[name](spark, input_dir)

    side_by_side(check)


def test_plant_conforms_and_validates_schemas_from_custom_reader(spark):
    table = make_arrow_table("lots", TABLES["lots"][:1])
    lots = spark.createDataFrame(
        table.drop_columns("setup").append_column("day", [["x"]])
    )
    assert collect_rows(Plant(lambda _: lots).lot_totals, "qty", "setup") == [(600, 0)]
    with pytest.raises(MissingColumnsError, match="net_s"):
        Plant(lambda _: lots.drop("net_s")).table("lots")


def test_column_names_may_contain_special_characters(spark):
    df = spark.createDataFrame([(" 5/1/2024 ", "4")], ["Fecha Inicio", "CANT. BOCAS"])
    assert collect_rows(coerce_measures(trim_text_columns(df), ["CANT. BOCAS"])) == [
        ("5/1/2024", 4)
    ]
    lots = spark.createDataFrame(
        make_arrow_table("lots", TABLES["lots"][:1]).append_column(
            "N.º `lote`", [["7"]]
        )
    )
    assert parse_and_filter_lots(lots).first()["N.º `lote`"] == "7"


def test_consolidation_preserves_extra_log_columns(spark, tmp_path):
    log = make_arrow_table("injection_log", [("5/1/2024", "INY 2", "Codo")] * 3)
    log = log.append_column("N.º lote", [[None, " 7", "8"]]).append_column(
        "Day", [["", "a", "b"]]
    )
    for job in (facts.consolidate_log, facts.injection_facts):
        (row,) = job(
            spark, write_input_tables(tmp_path / job.__name__, injection_log=log)
        ).collect()
        assert (row["N.º lote"], row["Day_log"]) == (" 7", "")


def test_archived_downtime_is_written_with_one_column_per_measure(spark, tmp_path):
    header = ["Inicio", "Nombre Maquina", "Receta", "Segundos"]
    stop = ["2/1/2024", "B 1", "P1", "1800"]
    lines = [
        (1, 1, header),
        (1, 2, stop),
        (2, 1, [*header, "parada_luz", "parada_LUZ"]),
        (2, 2, [*stop, "900"]),
    ]
    input_dir = write_input_tables(
        tmp_path, sheets=[(1, "stops"), (2, "stops")], sheet_lines=lines
    )
    result = intake.archive_downtime_reasons(spark, input_dir, f"{tmp_path}/out")
    assert sorted(collect_rows(result, "measure", "seconds")) == [
        ("parada_LUZ", 0),
        ("parada_luz", 900),
        ("total", 3600),
    ]
    written_df = spark.read.parquet(f"{tmp_path}/out/archive/downtime").drop(
        "production_key"
    )
    assert written_df.first().asDict() == {
        "total": 1,
        "parada_LUZ": 0,
        "parada_luz__2": 0.25,
    }


def test_quarantine_preserves_raw_values(spark, tiny_plant, tmp_path):
    intake.clean_lots(spark, tiny_plant, str(tmp_path))
    quarantine = read_stores(spark, f"{tmp_path}/clean/lots", LOTS).filter(
        "store = 'quarantine'"
    )
    assert_rows_equal(
        collect_rows(quarantine, "status", "raw.day_text", "raw.qty"),
        [("no_quantity", "29/01/2024", "0"), ("undated", "31/02/2024", "100")],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/clean/lots/store=kept").count()
        == len(TABLES["lots"]) - 2
    )


def test_archive_quarantine_records_rejection_reason_and_is_overwritten_on_rerun(
    spark, messy_plant, tmp_path
):
    header = ["Receta", "Inicio", "Segundos", "Nombre Maquina"]
    lines = [
        (1, 1, header),
        (1, 2, ["P1", None, "5"]),
        (2, 1, header[1:3]),
        (2, 2, ["a"]),
    ]
    lines += [(3, 2, ["b"]), (4, 2, ["c"])]
    input_dir = write_input_tables(
        tmp_path / "in",
        sheets=[(1, "stops"), (2, "stops"), (3, "orders")],
        sheet_lines=lines,
    )
    output_dir = Path(tmp_path, "out")
    intake.ingest_archive_sheets(spark, messy_plant, str(output_dir))
    assert intake.ingest_archive_sheets(spark, input_dir, str(output_dir)).count() == 4
    assert collect_rows(spark.read.parquet(f"{output_dir}/archive/stops")) == [
        (1, 2, "", "", "P1", "5", "")
    ]
    assert_rows_equal(
        collect_rows(
            spark.read.parquet(f"{output_dir}/archive/quarantine"),
            "problem",
            "missing_fields",
            "cells",
        ),
        [
            ("missing_fields", ["machine", "part_code"], ["a"]),
            ("unknown_tab", None, ["b"]),
            ("unknown_sheet", None, ["c"]),
        ],
    )
