"""Tests that streaming output is unaffected by micro-batch boundaries, arrival order, restarts and replays."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from taktline.operators.cleaning import parse_and_filter_stops
from taktline.plans import streams
from taktline.plans.catalog import JOBS
from taktline.sources.tables import stream_table
from taktline.streaming import stops
from tests.messy_plant import generate_messy_tables
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    deliver,
    collect_rows,
    write_input_tables,
)

STREAM_JOBS = [name for name, job in JOBS.items() if job.__module__ == streams.__name__]
STREAMED_TABLES = ("lots", "stops", "injection_log")
SECONDS_PER_YEAR = 365 * 86_400


def delete_last_commit(output_dir):
    """Delete the checkpoint's latest commit to simulate a crash just before it, so the last batch is replayed."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_handles_batch_boundaries_replay_and_year_old_file(
    spark, tmp_path_factory, side_by_side, name
):
    def check(name):
        base_dir = tmp_path_factory.mktemp(name)
        tables = generate_messy_tables(seed=11)
        # Only alerts depend on arrival order. Sorting by row number gives the other jobs out-of-order input.
        sort_columns = (
            ["loaded_at", "row_seq"]
            if name == "stream_downtime_alerts"
            else ["row_seq"]
        )
        direction = "ascending" if name == "stream_downtime_alerts" else "descending"
        chunks_by_table = {}
        for table_name in STREAMED_TABLES:
            rows = tables[table_name].sort_by(
                [(column, direction) for column in sort_columns]
            )
            chunk_size = len(rows) // 3 + 1
            chunks_by_table[table_name] = [
                rows.slice(start, chunk_size)
                for start in range(0, len(rows), chunk_size)
            ]

        input_dir = write_input_tables(
            base_dir / "in",
            **tables
            | {table_name: chunks[0] for table_name, chunks in chunks_by_table.items()},
        )
        output_dir = str(base_dir / "out")
        for table_name, chunks in chunks_by_table.items():
            os.utime(
                Path(input_dir, f"{table_name}.parquet", "part-000.parquet"),
                (0, os.path.getmtime(input_dir) - 60),
            )
            deliver(input_dir, table_name, chunks[1])
        JOBS[name](spark, input_dir, output_dir, files_per_batch=1)
        delete_last_commit(output_dir)
        for table_name, chunks in chunks_by_table.items():
            deliver(input_dir, table_name, chunks[2])
            os.utime(
                Path(input_dir, f"{table_name}.parquet", "part-002.parquet"),
                (0, os.path.getmtime(input_dir) - SECONDS_PER_YEAR),
            )
        result = JOBS[name](spark, input_dir, output_dir, files_per_batch=1)
        assert Path(output_dir, "checkpoint", "commits", "2").exists()
        assert assert_matches_reference_sql(result, name, input_dir) > 0

    side_by_side(check)


def test_late_stop_merges_two_bursts_across_week_boundary_in_running_stream(
    spark, tmp_path
):
    def make_stops(*start_times):
        return make_arrow_table(
            "stops", [(start_time, "AC 7", "P1", "5") for start_time in start_times]
        )

    initial_stops = make_stops(
        "7/1/2024 23:50",
        "7/1/2024 23:55",
        "8/1/2024 0:05",
        "8/1/2024 0:06",
        "8/1/2024 0:11:01",
    )
    input_dir = write_input_tables(tmp_path / "in", stops=initial_stops)
    output_dir = str(tmp_path / "out")
    query = stops.start_bursts(
        parse_and_filter_stops(stream_table(spark, input_dir, "stops")),
        output_dir,
        interval="1 second",
    )
    try:
        query.processAllAvailable()
        assert stops.read_bursts(spark, output_dir).isEmpty()
        deliver(input_dir, "stops", make_stops("8/1/2024"))
        query.processAllAvailable()
        assert collect_rows(
            stops.read_bursts(spark, output_dir), "n_stops", "stop_s"
        ) == [(5, 25)]
    finally:
        query.stop()


def test_stream_fails_and_identifies_new_file_missing_required_column(spark, tmp_path):
    lots = make_arrow_table("lots", [("2/1/2024", "B 1", "P1", "5", "60")])
    input_dir = write_input_tables(tmp_path / "in", lots=lots)
    output_dir = str(tmp_path / "out")
    result = streams.stream_production_facts(spark, input_dir, output_dir)
    deliver(input_dir, "lots", lots.rename_columns({"qty": "pieces"}))
    with pytest.raises(
        StreamingQueryException,
        match=r"part-001\.parquet lacks the required column\(s\): qty",
    ):
        streams.stream_production_facts(spark, input_dir, output_dir)
    assert collect_rows(result, "qty") == [(5,)]
