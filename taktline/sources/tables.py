"""Batch and streaming readers for the Parquet tables in an input folder."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from taktline.functions.text import quote_identifier, quote_literal
from taktline.sources.tabs import TABS, MissingColumnsError

_COLUMN_TYPES = {
    **{
        name: {
            "row_seq": "bigint",
            **dict.fromkeys(tab.field_names, "string"),
            "loaded_at": "timestamp_ntz",
        }
        for name, tab in TABS.items()
    },
    "roster": {"machine": "string", "family": "string", "report_pos": "bigint"},
    "machine_aliases": {"log_name": "string", "machine": "string"},
    "report_runs": {"run_id": "bigint", "run_at": "timestamp_ntz"},
    "sheets": {"sheet_id": "bigint", "tab": "string"},
    "sheet_lines": {
        "sheet_id": "bigint",
        "line_no": "bigint",
        "cells": "array<string>",
    },
}

# Sentinel values that never occur in real data. Spark's reader uses them as defaults for columns missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "string": r"'\U0010FFFF absent'",
    "bigint": "-9223372036854775807L",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999998'",
    "array<string>": r"array('\U0010FFFF absent')",
}


def table_schema(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in _COLUMN_TYPES[name].items()
    )


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{folder}/{name}.parquet"


def _get_required_columns(name: str, timed: bool) -> list[str]:
    return (
        ["row_seq", *TABS[name].required_names, *["loaded_at"] * timed]
        if name in TABS
        else [*_COLUMN_TYPES[name]]
    )


def _check_required_columns(
    source: str, required: list[str], present: Iterable[str]
) -> None:
    if missing := [column for column in required if column not in present]:
        raise MissingColumnsError(source, missing)


def _build_sentinel_schema(name: str, required: list[str]) -> StructType:
    """Build the declared schema with required columns defaulting to ``_MISSING_COLUMN_SENTINELS`` in files that lack them."""
    column_metadata = {
        column: {
            "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[_COLUMN_TYPES[name][column]]
        }
        for column in required
    }
    fields = StructType.fromDDL(table_schema(name))
    return StructType(
        [
            StructField(
                field.name, field.dataType, metadata=column_metadata.get(field.name)
            )
            for field in fields
        ]
    )


def _missing_column_exprs(name: str, required: list[str]) -> tuple[Column, Column]:
    """Return expressions for whether a row's file is missing any required columns, and for their names.

    The rows must be read with the schema from :func:`_build_sentinel_schema`.
    """
    predicates = {
        column: f"{column} = {_MISSING_COLUMN_SENTINELS[_COLUMN_TYPES[name][column]]}"
        for column in required
    }
    missing_names_sql = ", ".join(
        f"if({predicate}, '{column}', NULL)" for column, predicate in predicates.items()
    )
    return expr(" OR ".join(predicates.values())), expr(
        f"array_compact(array({missing_names_sql}))"
    )


def read_stored(
    spark: SparkSession, folder: str, name: str, timed: bool = False
) -> DataFrame:
    """Read a table with the merged schema of all its files, including undeclared columns.

    Raises :class:`MissingColumnsError`, naming the file, if any file is missing a required column. With ``timed``,
    a tab's ``loaded_at`` is also required. The check runs on the executors, where Parquet statistics allow the
    rows of valid files to be skipped.
    """
    path = table_path(folder, name)
    required = _get_required_columns(name, timed)
    merged_df = spark.read.option("mergeSchema", True).parquet(path)
    _check_required_columns(f"Table {name} ({path})", required, merged_df.columns)
    if len(merged_df.inputFiles()) > 1:
        sentinel_df = spark.read.schema(_build_sentinel_schema(name, required)).parquet(
            path
        )
        pushdown_columns = [
            column
            for column in required
            if _COLUMN_TYPES[name][column] in ("string", "bigint")
        ]
        for columns in filter(
            None,
            (
                pushdown_columns,
                [column for column in required if column not in pushdown_columns],
            ),
        ):
            has_missing, missing_columns = _missing_column_exprs(name, columns)
            invalid_file = (
                sentinel_df.filter(has_missing)
                .agg(F.min(struct("_metadata.file_path", missing_columns)))
                .first()[0]
            )
            if invalid_file:
                raise MissingColumnsError(
                    f"Table {name} ({invalid_file[0]})", invalid_file[1]
                )
    declared_fields = {
        field.name: field for field in StructType.fromDDL(table_schema(name))
    }
    return spark.read.schema(
        StructType(
            [declared_fields.get(field.name, field) for field in merged_df.schema]
        )
    ).parquet(path)


def conform_table(
    stored_df: DataFrame, name: str, timed: bool = False, include_extra: bool = False
) -> DataFrame:
    """Validate required columns and select the declared ones, filling missing optional columns with nulls.

    With ``include_extra``, undeclared columns are cast to string and kept in ``further``, an array of
    (``header``, ``cell``) structs.
    """
    present = stored_df.columns
    declared_types = _COLUMN_TYPES[name]
    _check_required_columns(
        f"Table {name}", _get_required_columns(name, timed), present
    )
    select_exprs = [
        column if column in present else f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in declared_types.items()
    ]
    if include_extra:
        cells_sql = ", ".join(
            f"({quote_literal(column)}, string({quote_identifier(column)}))"
            for column in list_extra_columns(stored_df, name)
        )
        select_exprs.append(
            f"CAST(array({cells_sql}) AS array<struct<header: string, cell: string>>) AS further"
        )
    return stored_df.selectExpr(*select_exprs)


def list_extra_columns(stored_df: DataFrame, name: str) -> list[str]:
    """Return the columns of a stored table that are not in its declared schema."""
    return [column for column in stored_df.columns if column not in _COLUMN_TYPES[name]]


def read_table(
    spark: SparkSession, folder: str, name: str, timed: bool = False
) -> DataFrame:
    """Read and validate a table with :func:`read_stored`, then conform it to its declared schema."""
    return conform_table(read_stored(spark, folder, name, timed), name)


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int | None = None,
    timed: bool = False,
) -> DataFrame:
    """Stream a table's files as they arrive, oldest first, with the table's declared schema.

    Files are read regardless of age. A file missing a required column fails the stream with an error naming the file.
    """
    path = table_path(folder, name)
    required = _get_required_columns(name, timed)
    _check_required_columns(
        f"Table {name} ({path})", required, spark.read.parquet(path).columns
    )
    # By default Spark skips files over a week older than the newest one, and copied files often keep their modification time.
    reader = spark.readStream.schema(_build_sentinel_schema(name, required)).option(
        "maxFileAge", "365000d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file but accepts a glob pattern that matches it.
    stream_df = reader.option("recursiveFileLookup", True).parquet(
        table_path(folder, "{" + name + "}")
    )
    has_missing, missing_columns = _missing_column_exprs(name, required)
    error_message = concat(
        "_metadata.file_path",
        lit(" lacks the required column(s): "),
        array_join(missing_columns, ", "),
    )
    validated_df = stream_df.filter(
        when(has_missing, raise_error(error_message)).otherwise(True)
    )
    return validated_df.select(
        *(
            col(column).alias(column, metadata={"checked": True})
            for column in _COLUMN_TYPES[name]
        )
    )
