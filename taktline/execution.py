"""Execution helpers for checkpointing, caching, partitioning and query plan control."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from taktline import files
from taktline.functions.text import quote_identifier

# Target working memory per task, and the compressed input split size that expands to roughly that much.
TASK_BYTES = 256 << 20
SPLIT_BYTES = 16 << 20
# Compression codec for Parquet files that store entire tabs.
COMPRESSION = "zstd"

_SCRATCH_DIRS: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("scratch")
# Spark's default size estimate, in bytes, for a table without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which all executors share.

    Only a local session may leave the setting unset; it then gets a temporary folder until Python exits.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="taktline-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None, label: str) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared directory."""
    return output or f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for repartitions that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(n_bytes: int) -> int:
    """Estimate the partition count for a stage that needs ``n_bytes`` of working memory.

    Spark sizes partitions by compressed shuffle bytes, which can be 20 times smaller.
    """
    return max(math.ceil(n_bytes / TASK_BYTES), 1)


def repartition_by_size(df: DataFrame, n_bytes: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a stage that needs ``n_bytes`` of working memory, keeping all cores busy."""
    spark = df.sparkSession
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartition(max(estimate_num_partitions(n_bytes), min_partitions), *keys)


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Other threads of the session see it too, so results must not depend on it."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input split size for actions in a ``with`` block so each task's rows fit in memory."""
    if spark._jconf.filesMaxPartitionBytes() <= SPLIT_BYTES:
        return nullcontext()
    return configured(spark, "spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss.

    A checkpoint inherits its plan's size estimate, and a join's estimate is the product of its inputs'. In a loop, the
    estimate itself would grow into an integer large enough to exhaust memory, so unrealistic estimates are discarded.
    """
    spark = df.sparkSession
    get_shared_dir(spark)
    checkpointed = df.checkpoint()
    plan = checkpointed._jdf.queryExecution().analyzed()
    _SCRATCH_DIRS.get([]).append((spark, plan.rdd().getCheckpointFile().get()))
    if plan.stats().sizeInBytes() <= _UNKNOWN_SIZE:
        return checkpointed
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def stash(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as compressed Parquet. Uses far less disk but does not preserve partitioning."""
    spark = df.sparkSession
    path = resolve_output_dir(spark, None, "stash")
    df.write.parquet(path, compression=COMPRESSION)
    _SCRATCH_DIRS.get([]).append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch() -> Iterator[None]:
    """On exit, delete the files that :func:`materialize` and :func:`stash` wrote inside the ``with`` block."""
    scratch_dirs: list[tuple[SparkSession, str]] = []
    token = _SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCRATCH_DIRS.reset(token)
        for spark, path in scratch_dirs:
            files.discard(spark, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the actions in a ``with`` block. Blocks lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def block_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate and projection pushdown into ``columns`` (default: all).

    Rows pass unchanged through a single-element generator that acts as an optimizer barrier. This has
    two benefits: filters on a parsed column do not re-evaluate the parsing, and branches of the same
    DataFrame keep identical plans, so Spark scans and shuffles their input once.
    """
    all_columns = [quote_identifier(name) for name in df.columns]
    barrier_columns = [quote_identifier(name) for name in columns] or all_columns
    passthrough_columns = [name for name in all_columns if name not in barrier_columns]
    return df.selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(barrier_columns)})))"
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, with a lookup table that has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    A table just grouped by the join key would skip its shuffle, so the optimizer barrier hides that partitioning.
    """
    return df.join(block_pushdown(lookup_df), on, how)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results, propagating any exception."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
