"""Test that incremental tables reach the same state however batches are split, replayed or interrupted."""

from datetime import date
from pathlib import Path

import pytest

from taktline import Plant, PlantConfig
from taktline.incremental.backfill import ReportArchive
from taktline.incremental.compaction import CleanedRowStore
from taktline.incremental.facts import FactStore
from taktline.incremental.tables import MergedTable, PartitionedTable
from taktline.operators.cleaning import validate_lots
from taktline.plans import history
from taktline.sources.tables import read_table
from taktline.sources.tabs import LOTS
from tests.support import (
    assert_matches_reference_sql,
    assert_rows_equal,
    create_table_df,
    collect_rows,
    measure_shuffle_bytes,
)

FACT_TABLES = ("lots", "stops", "standards")


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def generate_distinct_lots(spark):
    """Generate synthetic lots for a single day, each with a unique (machine, part) pair."""
    return create_table_df(
        spark,
        "lots",
        [
            ("2/1/2024", f"B {n * 7919 % 9973}", f"P-{n**3}", "5", "60")
            for n in range(20_000)
        ],
    )


def stop(*_):
    """Simulate the application being killed."""
    raise InterruptedError


def fail_after_partial_write(table, df):
    """Overwrite partitions with only some of their new rows, then fail."""
    PartitionedTable.replace(table, df.limit(3))
    raise InterruptedError


def test_small_merges_rewrite_only_affected_partitions(spark, tmp_path):
    def merge_and_get_rewritten_partitions(**tables):
        files_before = list_parquet_files(tmp_path / "facts")
        store.merge(
            *(
                create_table_df(spark, name, tables.get(name, []))
                for name in FACT_TABLES
            )
        )
        return {
            file.parent
            for file in list_parquet_files(tmp_path / "facts") - files_before
        }

    def make_lot(row_seq, day, machine):
        values = (f"{day}/1/2024", f"B {machine}", "P1", "5", "60")
        return {"row_seq": row_seq, **dict(zip(LOTS.field_names, values, strict=False))}

    store = FactStore(
        spark,
        str(tmp_path),
        PlantConfig(store_period_days=1, standard_key_separator="X"),
    )
    assert (
        len(
            merge_and_get_rewritten_partitions(
                lots=[
                    make_lot(5 * m + d, d + 1, m) for m in range(200) for d in range(5)
                ]
            )
        )
        == 5 * 8
    )
    store = FactStore(
        spark, str(tmp_path), PlantConfig(store_buckets=3, standard_key_separator="X")
    )
    assert (
        len(
            merge_and_get_rewritten_partitions(
                lots=[make_lot(9000 + day, day, 7) for day in (1, 2, 9)]
            )
        )
        == 3
    )
    assert dict(collect_rows(store.changes().groupBy("change").count())) == {
        "inserted": 1,
        "updated": 2,
        "unchanged": 998,
    }
    assert (
        len(
            merge_and_get_rewritten_partitions(
                standards=[("b9", "p 1", "Eje", "20", "1", "1")]
            )
        )
        == 5
    )
    assert (
        collect_rows(store.changes().filter("change != 'unchanged'"), "machine", "gph")
        == [("B 9", "20")] * 5
    )


def test_merge_keeps_file_count_constant_and_ignores_replayed_batch(spark, tmp_path):
    table = MergedTable(spark, f"{tmp_path}/sums", "day date, n bigint", "day")
    path_counts = set()
    batch_df = spark.sql("SELECT DATE '2024-01-02' AS day, 1L AS n")
    for batch_id in [*range(50), 49]:
        table.merge(
            batch_df,
            lambda existing_df: existing_df.union(batch_df)
            .groupBy("day")
            .sum()
            .toDF("day", "n"),
            batch_id,
        )
        path_counts.add(
            sum(
                path.is_dir() or path.suffix == ".parquet"
                for path in tmp_path.rglob("*")
            )
        )
    assert collect_rows(table.read(), "n") == [(50,)] and len(path_counts) == 1


def test_ingest_and_compaction_shuffle_less_than_one_repartition(spark, tmp_path):
    store = CleanedRowStore(spark, str(tmp_path), LOTS)
    lots_df = validate_lots(generate_distinct_lots(spark))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: store.deliver(lots_df)
    ) + measure_shuffle_bytes(spark, store.compact)
    repartitioned_df = store.read().repartition(8, "day")
    assert shuffle_bytes < measure_shuffle_bytes(spark, repartitioned_df.toArrow)


def test_compaction_preserves_keys_built_with_different_config(spark, tmp_path):
    raw_df = create_table_df(spark, "lots", [("2/1/2024", "B 1", "P1", "5", "60")] * 2)
    store = CleanedRowStore(spark, str(tmp_path), LOTS)
    lots_df = validate_lots(raw_df, PlantConfig(standard_key_separator="X"))
    for row_seq in (1, 2):
        store.deliver(lots_df.filter(f"row_seq = {row_seq}"))
        store.compact()
    assert_rows_equal(
        collect_rows(store.read()), collect_rows(lots_df, *store.read().columns)
    )


def test_compaction_retains_staged_files_if_a_row_is_missing(
    spark, tmp_path, monkeypatch
):
    def replace_dropping_one_row(table, df, overwrite_all):
        PartitionedTable.replace(table, df.filter("row_seq != 2"), overwrite_all)

    monkeypatch.setattr(MergedTable, "replace", replace_dropping_one_row)
    store = CleanedRowStore(spark, str(tmp_path), LOTS)
    store.deliver(
        validate_lots(
            create_table_df(spark, "lots", [("2/1/2024", "B 1", "P1", "5", "60")] * 3)
        )
    )
    with pytest.raises(RuntimeError, match="lacks delivered rows"):
        store.compact()
    assert list_parquet_files(tmp_path / "deliveries")


def test_merge_rewrites_only_changed_weeks(spark, tmp_path):
    def merge(**tables):
        store.merge(
            *(
                create_table_df(spark, name, tables.get(name, []))
                for name in FACT_TABLES
            )
        )

    store = FactStore(spark, str(tmp_path))
    merge(
        lots=[
            ("2/1/2024", "B 1", "P1", "5", "60"),
            ("9/1/2024", "B 1", "P2", "5", "60"),
        ],
        stops=[("16/1/2024 8:00", "b1", "P3", "1800")],
        standards=[("B 1", "P2", "Eje", "20", "1", "1")],
    )
    unchanged_files = list_parquet_files(tmp_path / "facts" / "period=2024-01-08")
    merge(
        lots=[
            {
                "row_seq": 9,
                "day_text": "16/1/2024",
                "machine": "B 1",
                "part_code": "P3",
                "qty": "5",
                "net_s": "60",
            }
        ],
        standards=[
            {"row_seq": 8, "machine": "B 1", "part_code": "P1", "gph": "10"},
            {"row_seq": 9, "machine": "B 1", "part_code": "P2", "gph": "99"},
        ],
    )
    expected = [
        (date(2024, 1, 2), 0, "10"),
        (date(2024, 1, 9), 0, "20"),
        (date(2024, 1, 16), 0.5, None),
    ]
    assert sorted(collect_rows(store.read(), "day", "stop_h", "gph")) == expected
    assert (
        unchanged_files
        and list_parquet_files(tmp_path / "facts" / "period=2024-01-08")
        == unchanged_files
    )


def test_merge_shuffle_size_is_proportional_to_rewritten_facts(scattered, tmp_path):
    store = FactStore(scattered, str(tmp_path))
    lots_df = generate_distinct_lots(scattered)
    stops_df = create_table_df(
        scattered, "stops", [("2/1/2024 8:00", "B 0", "P-0", "1800")]
    )
    standards_df = create_table_df(
        scattered, "standards", [("B 0", "P-0", "Eje", "20", "1", "1")]
    )
    store.merge(lots_df.filter("row_seq > 200"), stops_df, standards_df)
    shuffle_bytes = measure_shuffle_bytes(
        scattered,
        lambda: store.merge(lots_df.filter("row_seq <= 200"), stops_df, standards_df),
    )
    repartitioned_df = store.read().repartition(3, "machine")
    assert shuffle_bytes < 3 * measure_shuffle_bytes(
        scattered, repartitioned_df.toArrow
    )


def test_merge_joins_facts_only_with_standards(spark, tmp_path, monkeypatch):
    def capture_write(table, df, overwrite_all):
        n_joins = df._jdf.queryExecution().optimizedPlan().toString().count("Join")
        writes.append((collect_rows(df, "qty", "stop_h", "gph", "change"), n_joins))

    writes = []
    monkeypatch.setattr(MergedTable, "replace", capture_write)
    lots_df = create_table_df(spark, "lots", [("2/1/2024", "B 1", "P1", "5", "60")])
    stops_df = create_table_df(spark, "stops", [("2/1/2024 8:00", "b1", "P1", "1800")])
    FactStore(spark, str(tmp_path)).merge(
        lots_df,
        stops_df,
        create_table_df(spark, "standards", [("B 1", "P1", "Eje", "20")]),
    )
    assert writes == [([(5, 0.5, "20", "inserted")], 1)]


def test_upsert_is_idempotent(spark, messy_plant, tmp_path):
    initial_count = history.upsert_production_facts(
        spark, messy_plant, str(tmp_path)
    ).count()
    files_before = list_parquet_files(tmp_path / "facts")
    rerun_df = history.upsert_production_facts(spark, messy_plant, str(tmp_path))
    assert collect_rows(rerun_df.groupBy("change").count()) == [
        ("unchanged", initial_count)
    ]
    assert list_parquet_files(tmp_path / "facts") == files_before


def test_backfill_resumes_after_failure_and_overwrites_only_selected_run(
    spark, messy_plant, tmp_path, monkeypatch
):
    plant = Plant.open(spark, messy_plant)
    runs_df = plant.table("report_runs")
    archive = ReportArchive(spark, str(tmp_path), runs_per_batch=4)
    first_run_id, *other_run_ids = sorted(
        run_id for (run_id,) in collect_rows(runs_df, "run_id")
    )

    def list_run_files(*run_ids):
        return [
            list_parquet_files(tmp_path / "reports" / f"run_id={run_id}")
            for run_id in run_ids
        ]

    original_store = ReportArchive._store
    side_effects = iter([ReportArchive._store, stop])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            ReportArchive,
            "_store",
            lambda *args: next(side_effects, original_store)(*args),
        )
        archive.complete(plant, runs_df)
    first_run_files = list_run_files(first_run_id)
    archive.complete(plant, runs_df)
    assert list_run_files(first_run_id) == first_run_files

    other_run_files = list_run_files(*other_run_ids)
    archive.replace(plant, runs_df.filter(f"run_id = {first_run_id}"))
    assert (
        list_run_files(first_run_id) != first_run_files
        and list_run_files(*other_run_ids) == other_run_files
    )
    assert_matches_reference_sql(archive.read(), "backfill_reports", messy_plant)


def test_backfill_scans_each_tab_once_across_batches(spark, messy_plant, tmp_path):
    def read_with_row_counter(name):
        df, row_counters[name] = read_table(
            spark, messy_plant, name
        ), spark.sparkContext.accumulator(0)
        counter = row_counters[name]
        return df.mapInArrow(
            lambda batches: (counter.add(len(batch)) or batch for batch in batches),
            df.schema,
        )

    row_counters = {}
    ReportArchive(spark, str(tmp_path), 4).complete(
        Plant(read_with_row_counter), read_table(spark, messy_plant, "report_runs")
    )
    for name in (*FACT_TABLES, "injection_log"):
        assert row_counters[name].value == read_table(spark, messy_plant, name).count()
