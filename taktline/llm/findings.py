"""Join findings back to their documents while shuffling as little text as possible.

Findings usually cover a small fraction of a corpus, but they grow with it, so they can only be broadcast up to a
size limit. Above that limit, a plain join would shuffle every text. Instead, a bounded-size, single-hash Bloom
filter excludes most documents that have no findings, and only the rest are shuffled. The join itself is still
exact, so false positives do not affect the result.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    expr,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from taktline.execution import materialize

# Broadcast threshold, in entries of a few tens of bytes each.
BROADCAST_ENTRIES = 500_000
# Per-row weight for jobs that hold several broadcasts at once, so their combined size stays within the threshold.
ONE_OF_SEVERAL = 8
# Maximum number of Bloom filter blocks (32 MB in total).
SIEVE_BLOCKS = 8192

# Size of the bitmaps built by Spark's bitmap_construct_agg.
_BLOCK_BITS = 32_768
_BITS_PER_ID = 32


def _count_rows_and_entries(df: DataFrame, entries: Column | None) -> tuple[int, int]:
    """Return the row count and the total entry count."""
    n_rows, n_entries = df.agg(
        count("*"), F.sum(lit(1) if entries is None else entries)
    ).first()
    return n_rows, n_entries or 0


def prepare_join_side(table: DataFrame, entries: Column | None = None) -> DataFrame:
    """Materialize ``table`` and add a broadcast hint if it is within the broadcast threshold.

    ``entries`` gives the number of entries each row counts as, for tables with array columns.
    """
    materialized = materialize(table)
    return (
        broadcast(materialized)
        if _count_rows_and_entries(materialized, entries)[1] <= BROADCAST_ENTRIES
        else materialized
    )


def join_for_reuse(
    df: DataFrame, table: DataFrame, on: str, entries: Column | None = None
) -> DataFrame:
    """Join an already materialized ``df`` with ``table``. Shuffle joins are materialized so consumers can reuse them."""
    materialized = materialize(table)
    if _count_rows_and_entries(materialized, entries)[1] <= BROADCAST_ENTRIES:
        return df.join(broadcast(materialized), on)
    return materialize(df.join(materialized, on))


def build_bloom_filter(table: DataFrame, key: str, n_blocks: int) -> Column:
    """Return a predicate testing whether ``doc_id`` is in the ``key`` column of ``table``.

    The predicate is never null and has no false negatives, but may have a few false positives.
    """

    def hash_to_block_and_bit(column: str) -> tuple[Column, Column]:
        hashed = xxhash64(col(column).cast("long"))
        return pmod(shiftright(hashed, 32), lit(n_blocks)), pmod(
            hashed, lit(_BLOCK_BITS)
        )

    empty_blocks = table.sparkSession.range(n_blocks).selectExpr(
        "id AS block", "bigint(NULL) AS bit"
    )
    blocks = empty_blocks.union(table.select(*hash_to_block_and_bit(key))).groupBy(
        "block"
    )
    blocks = blocks.agg(bitmap_construct_agg("bit").alias("bits"))
    bitmaps = blocks.agg(
        expr("sort_array(collect_list(struct(block, bits))).bits")
    ).scalar()
    block, bit = (index.cast("int") for index in hash_to_block_and_bit("doc_id"))
    byte = conv(
        F.hex(get(bitmaps, block).substr(shiftright(bit, 3) + 1, lit(1))), 16, 10
    ).cast("int")
    return getbit(byte, bit % 8) == 1


class DocumentSideTable:
    """A materialized side table with document ids in column ``key``, sized as in :func:`prepare_join_side`."""

    def __init__(
        self, table: DataFrame, key: str = "doc_id", entries: Column | None = None
    ):
        self.table, self._sieve = materialize(table), None
        n_rows, n_entries = _count_rows_and_entries(self.table, entries)
        if n_entries <= BROADCAST_ENTRIES:
            self.table = broadcast(self.table)
        # With more ids than bits, the Bloom filter would saturate and let most documents through.
        elif n_rows <= SIEVE_BLOCKS * _BLOCK_BITS:
            self._sieve = build_bloom_filter(
                self.table,
                key,
                min(math.ceil(n_rows * _BITS_PER_ID / _BLOCK_BITS), SIEVE_BLOCKS),
            )

    def meet(
        self, docs: DataFrame, on: Column | str = "doc_id", how: str = "inner"
    ) -> DataFrame:
        """Join ``docs`` with the table (inner, left, semi or anti). ``on`` must imply equal document ids."""
        if self._sieve is None:
            return docs.join(self.table, on, how)
        # Spark optimizes away a join with an empty table, dropping or keeping these rows according to the join type.
        unmatched_docs = docs.filter(~self._sieve).join(self.table.limit(0), on, how)
        return docs.filter(self._sieve).join(self.table, on, how).union(unmatched_docs)
