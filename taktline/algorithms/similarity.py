"""Exact nearest-match search within edit distance 2, without an all-pairs comparison.

If two strings are at most two edits apart, stripping their common prefix and suffix leaves the edits
at the first and last remaining characters. The strings can therefore be made equal by deleting at most
two characters from each, at *branch positions*, where a string diverges from another as in a trie. One
deletion is at a forward branch position; the other is at a backward one or directly after the first.
A string has few branch positions regardless of its length, and each such deletion yields a signature.

Candidates that produce the same signature through the same deletion are equally distant from a query
along that edit path, so only the smallest is kept. Thousands of names that differ only in a serial
number, or that share long boilerplate, therefore cost no more per name than any others.

The joins use sort-merge hints because Spark would estimate their input sizes from before the explode.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from taktline.execution import skew_safe_join, materialize, get_shuffle_partitions

MAX_EDITS = 2


def _with_text_id(df: DataFrame, key: str, column: str) -> DataFrame:
    texts = df.selectExpr(
        key,
        column,
        f"upper({column}) AS text",
        f"xxhash64({key}, upper({column})) AS text_id",
    )
    # Each text is later exploded into dozens of rows, so the partitions must not be coalesced by size.
    return texts.repartition(get_shuffle_partitions(df.sparkSession), "text_id")


def _find_branch_positions(texts: DataFrame, key: str) -> DataFrame:
    """Return the ``forwards`` (prefix) and ``backwards`` (suffix) branch positions for each ``text_id``.

    Hash collisions can only add extra positions, which does not affect correctness.
    """
    prefixes = (
        texts.selectExpr(
            "*",
            "length(text) AS size",
            "stack(2, true, text, false, reverse(text)) AS (ahead, reading)",
        )
        .selectExpr("*", "explode(sequence(1, size + 1)) AS step")
        .selectExpr(
            "text_id",
            "ahead",
            "if(ahead, step, size + 1 - step) AS position",
            f"xxhash64({key}, ahead, left(reading, step - 1)) AS stem",
            "if(step > size, -1, ascii(substr(reading, step, 1))) AS next",
        )
    )
    branching_prefixes = (
        prefixes.groupBy("stem")
        .agg(expr("min(next) != max(next) AS is_fork"))
        .filter("is_fork")
    )
    return (
        skew_safe_join(prefixes.hint("merge"), branching_prefixes, "stem", "semi")
        .groupBy("text_id")
        .agg(
            expr("collect_set(position) FILTER (WHERE ahead) AS forwards"),
            expr("collect_set(position) FILTER (WHERE NOT ahead) AS backwards"),
        )
    )


def _build_deletion_signatures(
    texts: DataFrame, branch_positions: DataFrame, key: str, column: str
) -> DataFrame:
    """Return one signature per text and ``deletion``. Deleting at an out-of-range position is a no-op."""
    remaining_text = (
        "concat(left(text, i - 1), substr(text, i + 1, j - i - 1), substr(text, j + 1))"
    )
    return (
        texts.join(branch_positions, "text_id", "left")
        .selectExpr("*", "explode(array_union(nvl(forwards, array()), array(0))) AS i")
        .selectExpr(
            "*",
            "explode(array_union(nvl(backwards, array()), array(i + 1, length(text) + 1))) AS j",
        )
        .filter("i < j")
        .selectExpr(
            key,
            column,
            f"xxhash64({remaining_text}) AS signature",
            "struct(length(text), i, j) AS deletion",
        )
    )


def find_nearest_matches(
    queries: DataFrame, candidates: DataFrame, key: str, column: str
) -> DataFrame:
    """Find each query's nearest candidate with the same ``key``, case-insensitively and within two edits.

    Returns the key, the query text in ``column``, the ``candidate`` and their Levenshtein
    ``distance``. Ties are broken by choosing the lexicographically smallest candidate.
    """
    query_texts = _with_text_id(queries, key, column)
    candidate_texts = _with_text_id(candidates, key, column)
    branch_positions = materialize(
        _find_branch_positions(query_texts.union(candidate_texts), key)
    )
    representatives = (
        _build_deletion_signatures(candidate_texts, branch_positions, key, column)
        .groupBy("signature", key, "deletion")
        .agg(F.min(column).alias("candidate"))
    )
    pairs = (
        _build_deletion_signatures(query_texts, branch_positions, key, column)
        .hint("merge")
        .join(representatives, ["signature", key])
    )
    return (
        pairs.selectExpr(
            "*",
            f"levenshtein(upper({column}), upper(candidate), {MAX_EDITS}) AS distance",
        )
        .filter("distance >= 0")
        .groupBy(key, column)
        .agg(expr("min(struct(distance, candidate)) AS best"))
        .select(key, column, "best.candidate", "best.distance")
    )
