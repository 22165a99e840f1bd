"""Storage for validated rows, split into a typed table of valid rows and a quarantine of rejected rows.

Both are written in a single pass and commit, as the partitions ``<folder>/store=kept`` and
``<folder>/store=quarantine``, so the tab is parsed once and the two are always consistent.
Quarantined rows retain their original values in the ``raw`` struct.
"""

from pyspark.sql import DataFrame, SparkSession

from taktline.sources.tabs import LOG_COUNTERS, LOT_MEASURES, Tab

STORE_COLUMN = "store"

TYPED_COLUMNS = {
    "lots": {
        "row_seq": "bigint",
        "day": "date",
        "machine": "string",
        "part_spelling": "string",
        **dict.fromkeys(LOT_MEASURES, "double"),
        "production_key": "string",
        "standard_key": "string",
        "status": "string",
    },
    "stops": {
        "row_seq": "bigint",
        "started_at": "timestamp_ntz",
        "day": "date",
        "machine_key": "string",
        "part_key": "string",
        "reason": "string",
        "stop_s": "double",
        "production_key": "string",
        "status": "string",
    },
    "injection_log": {
        "row_seq": "bigint",
        "day": "date",
        "machine": "string",
        "part_name": "string",
        **dict.fromkeys(LOG_COUNTERS, "double"),
        "injection_key": "string",
        "status": "string",
    },
}


def get_stores_folder(output: str, tab: Tab) -> str:
    """Return the folder where cleaning jobs write a tab's valid and quarantined rows."""
    return f"{output}/clean/{tab.name}"


def with_raw_cells(df: DataFrame, tab: Tab) -> DataFrame:
    """Copy the tab's fields into a ``raw`` struct so the original values are preserved through parsing."""
    return df.selectExpr("*", f"struct({', '.join(tab.field_names)}) AS raw")


def route_by_status(validated_df: DataFrame, tab: Tab) -> DataFrame:
    """Select the typed columns, ingestion time, raw values (rejected rows only) and ``store`` partition column."""
    return validated_df.selectExpr(
        *TYPED_COLUMNS[tab.name],
        "loaded_at",
        "if(status = 'kept', NULL, raw) AS raw",
        f"if(status = 'kept', 'kept', 'quarantine') AS {STORE_COLUMN}",
    )


def write_stores(validated_df: DataFrame, folder: str, tab: Tab) -> None:
    """Create or overwrite both stores. Rows are clustered by day so short-window reports can skip other days."""
    clustered_df = (
        route_by_status(validated_df, tab)
        .hint("rebalance", "day")
        .sortWithinPartitions(STORE_COLUMN, "day")
    )
    writer = clustered_df.write.partitionBy(STORE_COLUMN)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def read_stores(spark: SparkSession, folder: str, tab: Tab) -> DataFrame:
    """Read both stores, either of which may be empty. Filtering on ``store`` prunes the other partition."""
    raw_type = f"struct<{', '.join(f'{name}: string' for name in tab.field_names)}>"
    column_types = {
        **TYPED_COLUMNS[tab.name],
        "loaded_at": "timestamp_ntz",
        "raw": raw_type,
        STORE_COLUMN: "string",
    }
    return spark.read.schema(
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    ).parquet(folder)


def read_kept(spark: SparkSession, output: str, tab: Tab) -> DataFrame:
    """Read the valid, typed rows that a cleaning job wrote to ``output``."""
    return (
        read_stores(spark, get_stores_folder(output, tab), tab)
        .filter(f"{STORE_COLUMN} = 'kept'")
        .drop("raw", "status", STORE_COLUMN)
    )
