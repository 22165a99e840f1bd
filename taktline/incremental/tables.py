"""Partitioned tables whose update cost is proportional to the affected partitions.

Arbitrarily late rows must still be counted, so streaming state cannot be bounded by a watermark. State is stored here
instead, as aggregates that each delivery is merged into. Reads scan only the partitions, with no deltas to replay.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructType

from taktline import files
from taktline.config import DEFAULT_CONFIG, PlantConfig
from taktline.execution import COMPRESSION, scratch
from taktline.incremental.journal import Journal

PARTITION_COLUMNS = ("period", "bucket")


@dataclass(frozen=True)
class DerivedColumns:
    """The ``columns`` that ``derive`` can usually recompute from the others, so they need not be shuffled.

    Packing is lossless: rows whose values differ from the derived ones retain them. ``known`` is an optional SQL
    predicate for the rows guaranteed to have the derived values; setting it skips the comparison.
    """

    columns: Sequence[str] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None
    known: str | None = None

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the derived columns with a ``_given`` struct, which is null if they can be recomputed."""
        if not self.columns:
            return df
        struct_sql = f"struct({', '.join(self.columns)})"
        other_columns = df.drop(*self.columns).columns
        if self.known:
            return df.selectExpr(
                *other_columns, f"if({self.known}, NULL, {struct_sql}) AS _given"
            )
        derived_df = self.derive(
            df.selectExpr(*other_columns, f"{struct_sql} AS _given")
        )
        return derived_df.selectExpr(
            *other_columns, f"if(_given = {struct_sql}, NULL, _given) AS _given"
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Reverse :meth:`pack`, placing the restored columns last."""
        if "_given" not in df.columns:
            return df
        restored_exprs = (
            f"if(_given IS NULL, {name}, _given.{name}) AS {name}"
            for name in self.columns
        )
        return self.derive(df).selectExpr(*df.drop("_given").columns, *restored_exprs)


@dataclass
class PartitionedTable:
    """A table partitioned as ``<path>/period=<first day>/bucket=<number>``, with per-partition overwrites.

    A row's period is the date range containing the SQL expression ``day``, and its bucket is a hash of the
    expression ``key``. Period length and bucket count are taken from ``config`` at creation and then stay fixed.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    day: str = "day"
    config: PlantConfig = DEFAULT_CONFIG
    derived: DerivedColumns = field(default=DerivedColumns(), kw_only=True)

    def read(self) -> DataFrame:
        """Return the stored rows."""
        return self._scan(self.path).drop(*PARTITION_COLUMNS)

    def holding(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to, without listing files in other periods."""
        partitions = (
            self._placed(df)
            .groupBy(expr("string(period)"))
            .agg(collect_set("bucket"))
            .collect()
        )
        periods = ",".join(period for period, _ in partitions)
        if not (folders := files.find(self.spark, f"{self.path}/period={{{periods}}}")):
            return self._nothing()
        partitions_sql = ", ".join(
            f"'{period}/{bucket}'"
            for period, buckets in partitions
            for bucket in buckets
        )
        return (
            self._scan(*folders)
            .filter(
                f"concat(string(period), '/', string(bucket)) IN ({partitions_sql})"
            )
            .drop(*PARTITION_COLUMNS)
        )

    def in_buckets_of(self, keys: DataFrame) -> DataFrame:
        """Read the buckets that ``keys`` hash to, across all periods."""
        buckets = keys.agg(expr(f"collect_set({self._bucket()})")).first()[0]
        return (
            self._scan(self.path)
            .filter(col("bucket").isin(buckets))
            .drop(*PARTITION_COLUMNS)
        )

    def replace(self, df: DataFrame, everything: bool = False) -> None:
        """Overwrite the partitions in ``df``, which must be complete, or the whole table if ``everything`` is set."""
        output_df = self._placed(df).select(*self._schema.names, *PARTITION_COLUMNS)
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        rebalanced = self.derived.unpack(
            self.derived.pack(output_df).hint("rebalance", *PARTITION_COLUMNS)
        )
        writer = (
            rebalanced.select(*output_df.columns)
            .write.partitionBy(*PARTITION_COLUMNS)
            .mode("overwrite")
        )
        writer = writer.option(
            "partitionOverwriteMode", "static" if everything else "dynamic"
        )
        writer.parquet(self.path, compression=COMPRESSION)
        files.touch(self.spark, "{}/_layout.{}.{}".format(self.path, *self._layout))

    def backed_by(
        self, schema: str, derive: Callable[[DataFrame], DataFrame]
    ) -> "MergedTable":
        """Return a mergeable base table with the same partitioning, whose merges refresh this table via ``derive``."""

        def publish(df: DataFrame) -> None:
            with scratch():
                self.replace(derive(df))

        period_days, n_buckets = self._layout
        config = replace(
            self.config, store_period_days=period_days, store_buckets=n_buckets
        )
        return MergedTable(
            self.spark,
            f"{self.path}_basis",
            schema,
            self.key,
            self.day,
            config,
            publish=publish,
        )

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _layout(self) -> tuple[int, int]:
        for marker in files.find(self.spark, f"{self.path}/_layout.*"):
            _, period_days, n_buckets = marker.rsplit(".", 2)
            return int(period_days), int(n_buckets)
        return self.config.store_period_days, self.config.store_buckets

    def _bucket(self) -> str:
        return f"int(pmod(xxhash64({self.key}), {self._layout[1]}))"

    def _placed(self, df: DataFrame) -> DataFrame:
        # Periods are anchored to a Monday.
        period_sql = (
            f"date_sub({self.day}, pmod(unix_date({self.day}) + 3, {self._layout[0]}))"
        )
        return df.selectExpr(
            "*", f"{period_sql} AS period", f"{self._bucket()} AS bucket"
        )

    def _scan(self, *folders: str) -> DataFrame:
        schema = (
            StructType([*self._schema]).add("period", "date").add("bucket", "integer")
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _nothing(self) -> DataFrame:
        return self.spark.createDataFrame([], self._schema).limit(0)


@dataclass
class MergedTable(PartitionedTable):
    """A partitioned table into which each delivery is merged exactly once.

    ``publish`` is called with the new contents of the changed partitions to update downstream tables. It is
    called again if the merge was interrupted.
    """

    publish: Callable[[DataFrame], None] | None = None

    @property
    def journal(self) -> Journal:
        """The commit log that tracks merged deliveries."""
        return Journal(self.spark, f"{self.path}_journal", self._apply)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        delivery_id: int | None = None,
    ) -> None:
        """Overwrite the partitions that ``df`` maps to with the result of ``combine`` on their current contents.

        A ``delivery_id`` at or below the last committed one, such as a replayed micro-batch, is skipped.
        """
        last_delivery_id = self.journal.finish()
        delivery_id = last_delivery_id + 1 if delivery_id is None else delivery_id
        if last_delivery_id < 0:
            self.replace(combine(self._nothing()), everything=True)
            if self.publish:
                self.publish(self.read())
            self.journal.begin(delivery_id)
        elif delivery_id > last_delivery_id:
            self.journal.commit(
                delivery_id,
                self.derived.pack(
                    combine(self.holding(df)).select(*self._schema.names)
                ),
            )

    def unstored(self, df: DataFrame, key_columns: list[str]) -> DataFrame:
        """Return the rows of ``df`` not yet stored, matching on ``key_columns``, which must determine the partition."""
        return (
            df
            if self.journal.finish() < 0
            else df.join(self.holding(df), key_columns, "anti")
        )

    def _apply(self, df: DataFrame) -> None:
        df = self.derived.unpack(df)
        self.replace(df)
        if self.publish:
            self.publish(df)
