"""Helpers for building small input datasets and comparing results with expected rows or reference SQL."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from taktline.plans.sql import build_statement
from taktline.sources.tables import table_schema
from taktline.sources.tabs import TABS

_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    **{
        name: pa.schema(
            {
                "row_seq": pa.int64(),
                **dict.fromkeys(tab.field_names, pa.string()),
                "loaded_at": _TIMESTAMP_TYPE,
            }
        )
        for name, tab in TABS.items()
    },
    "roster": pa.schema(
        {"machine": pa.string(), "family": pa.string(), "report_pos": pa.int64()}
    ),
    "machine_aliases": pa.schema({"log_name": pa.string(), "machine": pa.string()}),
    "report_runs": pa.schema({"run_id": pa.int64(), "run_at": _TIMESTAMP_TYPE}),
    "sheets": pa.schema({"sheet_id": pa.int64(), "tab": pa.string()}),
    "sheet_lines": pa.schema(
        {"sheet_id": pa.int64(), "line_no": pa.int64(), "cells": pa.list_(pa.string())}
    ),
}
DEFAULT_LOADED_AT = datetime(2023, 11, 1)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

type Rows = Iterable[Mapping | Sequence]


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples of its leading column values.

    For a spreadsheet tab, tuples start at the first text column. Unless a row overrides them,
    ``row_seq`` is assigned sequentially and ``loaded_at`` is the early ``DEFAULT_LOADED_AT``.
    """
    columns = TABS[name].field_names if name in TABS else SCHEMAS[name].names
    records = (
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=False))
        for row in rows
    )
    numbered_records = [
        {"row_seq": seq, "loaded_at": DEFAULT_LOADED_AT, **record}
        for seq, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(numbered_records, SCHEMAS[name])


def create_table_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), table_schema(name))


def create_df(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, with space-separated column names and inferred types."""
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=columns.split())
    )


def deliver(folder: Path | str, name: str, table: pa.Table) -> None:
    """Add a Parquet file to a table atomically, since a stream may be watching the folder."""
    directory = Path(folder, f"{name}.parquet")
    directory.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(directory.iterdir())):03d}.parquet"
    pq.write_table(table, directory / f".{file_name}")
    (directory / f".{file_name}").rename(directory / file_name)


def write_input_tables(folder: Path, **tables: Rows | pa.Table) -> str:
    """Write all input tables to a folder. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, ())
        deliver(
            folder,
            name,
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_sql(name: str, folder: str) -> pd.DataFrame:
    """Run a reference SQL statement, or one of the shared intermediate steps, in DuckDB."""
    return connect_duckdb(folder).sql(build_statement(name)).df(date_as_object=True)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a list of plain tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files that an action writes in a local session."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def _sort_key(row: Sequence) -> tuple:
    labels = [repr(value) for value in row if not isinstance(value, float | int)]
    numbers = [value for value in row if isinstance(value, float | int)]
    return labels, [
        float(f"{value:.7g}") if isinstance(value, float) else value
        for value in numbers
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order. Doubles use a tolerance, since summation order can vary."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(result_df: DataFrame, name: str, folder: str) -> int:
    """Assert that the schema and rows match the job's reference SQL, and return the row count."""
    expected = connect_duckdb(folder).sql(build_statement(name))
    expected_types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    assert result_df.dtypes == list(
        zip(expected.columns, expected_types, strict=True)
    ), result_df.dtypes
    rows = collect_rows(result_df)
    assert_rows_equal(rows, expected.fetchall())
    return len(rows)
