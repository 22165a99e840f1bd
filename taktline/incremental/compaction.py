"""Compaction of small deliveries of cleaned rows into one table per tab, partitioned by production day."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, to_date

from taktline import files
from taktline.config import DEFAULT_CONFIG
from taktline.execution import (
    COMPRESSION,
    materialize,
    scratch,
    use_small_splits,
    stash,
)
from taktline.incremental.tables import DerivedColumns, MergedTable
from taktline.operators.cleaning import with_lot_keys
from taktline.operators.keys import join_production_key, with_injection_key
from taktline.sinks.quarantine import TYPED_COLUMNS
from taktline.sources.tabs import Tab

_DAILY_PARTITION_CONFIG = replace(DEFAULT_CONFIG, store_period_days=1, store_buckets=1)
_ROW_ID_COLUMNS = ["day", "row_seq"]
_DERIVED_KEYS = {
    "lots": DerivedColumns(["production_key", "standard_key"], with_lot_keys),
    "stops": DerivedColumns(["production_key"], join_production_key),
    "injection_log": DerivedColumns(["injection_key"], with_injection_key),
}


class CleanedRowStore:
    """Stores a tab's valid rows in ``<folder>/<tab>/period=<day>``, staging them in ``<folder>/deliveries/<tab>``."""

    def __init__(self, spark: SparkSession, folder: str, tab: Tab):
        self._columns = TYPED_COLUMNS[tab.name] | {"loaded_at": "timestamp_ntz"}
        self._schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self._columns.items()
        )
        self._table = MergedTable(
            spark,
            f"{folder}/{tab.name}",
            self._schema,
            "day",
            config=_DAILY_PARTITION_CONFIG,
            derived=_DERIVED_KEYS[tab.name],
        )
        self._spark = spark
        self._waiting = f"{folder}/deliveries/{tab.name}"
        self._own = []

    def is_empty(self) -> bool:
        """Return True if nothing has been compacted yet."""
        return self._table.journal.last_delivery() < 0

    def deliver(self, classified_rows: DataFrame) -> None:
        """Stage the rows with status ``kept``, as one delivery per arrival date.

        Each task writes one file per date in its input; :meth:`compact` merges the small files later.
        """
        path = f"{self._waiting}/{uuid.uuid4().hex}"
        valid_rows = classified_rows.filter("status = 'kept'").select(
            *self._columns, to_date("loaded_at").alias("arrived")
        )
        with use_small_splits(self._spark):
            valid_rows.write.partitionBy("arrived").parquet(
                path, compression=COMPRESSION
            )
        self._own.append(path)

    def compact(self) -> None:
        """Merge all staged rows into their day partitions, leaving other partitions unchanged.

        Rows are deduplicated by ``row_seq``. After verifying that every staged row is in the table, this deletes the
        deliveries written by this instance. Deliveries from other runs are also merged, but left for them to delete.
        """
        if not files.find(self._spark, self._waiting):
            return
        staged_rows = (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self._waiting)
        )
        with scratch():
            staged_bitmaps = materialize(_build_row_bitmaps(staged_rows))
            new_rows = self._new_rows(staged_rows, staged_bitmaps)
            self._table.merge(new_rows, new_rows.unionByName)
            if (
                not self._beside_stored(staged_bitmaps)
                .filter("stored IS NULL OR (bits & ~stored) != 0")
                .isEmpty()
            ):
                raise RuntimeError(
                    f"{self._table.path} lacks delivered rows, so the deliveries were kept."
                )
        while self._own:
            files.discard(self._spark, self._own.pop())

    def read(self) -> DataFrame:
        """Return the compacted rows."""
        return self._table.read()

    def _new_rows(self, staged_rows: DataFrame, staged_bitmaps: DataFrame) -> DataFrame:
        """Return the deduplicated staged rows not yet stored. Only days whose bitmaps show duplicates are shuffled."""
        duplicate_blocks = self._beside_stored(staged_bitmaps).filter(
            "(bits & stored) != 0 OR n_rows > bit_count(bits)"
        )
        if not (
            duplicate_days := [
                day for (day,) in duplicate_blocks.select("day").distinct().collect()
            ]
        ):
            return staged_rows
        needs_dedupe = col("day").isin(duplicate_days)
        deduped = stash(
            self._table.unstored(
                staged_rows.filter(needs_dedupe), _ROW_ID_COLUMNS
            ).dropDuplicates(_ROW_ID_COLUMNS)
        )
        return staged_rows.filter(~needs_dedupe).unionByName(deduped)

    def _beside_stored(self, bitmaps: DataFrame) -> DataFrame:
        """Add a ``stored`` column with the table's bitmap for the same day and block, or null if there is none."""
        stored_rows = self._table.holding(
            bitmaps.limit(0) if self._table.journal.finish() < 0 else bitmaps
        )
        return bitmaps.join(
            _build_row_bitmaps(stored_rows).selectExpr(
                "day", "block", "bits AS stored"
            ),
            ["day", "block"],
            "left",
        )


def _build_row_bitmaps(df: DataFrame) -> DataFrame:
    """Return a bitmap of the ``row_seq`` values present and a row count, per day and ``block`` of 64 values."""
    blocks = df.groupBy("day", expr("shiftright(row_seq, 6) AS block"))
    return blocks.agg(
        expr("bit_or(shiftleft(1L, int(row_seq & 63))) AS bits"),
        count("*").alias("n_rows"),
    )
