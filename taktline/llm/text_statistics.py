"""Surface-level text statistics, computed using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from taktline.llm.frames import text_column, get_unique_column_name

REPEAT_WINDOW = 8
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark re-evaluates expressions inside a lambda per element."""
    return transform(array(value), func)[0]


def _count_duplicate_window_words(windows: Column) -> Column:
    """Count the words covered by windows with a duplicate hash, found by sorting and comparing adjacent entries."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
    )
    n_covered = _evaluate_once(
        _evaluate_once(sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)


def _count_repeated_words(words: Column) -> Column:
    def hash_windows(hashes: Column) -> Column:
        starts = sequence(lit(1), size(hashes) - (REPEAT_WINDOW - 1))
        return transform(
            starts, lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
        )

    n_covered = _evaluate_once(
        _evaluate_once(transform(words, lambda word: xxhash64(word)), hash_windows),
        _count_duplicate_window_words,
    )
    return when(size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _build_statistics_column(text: Column) -> Column:
    def build_struct(words: Column, lines: Column) -> Column:
        def count_ascii_chars(pattern: str) -> Column:
            return octet_length(text) - octet_length(regexp_replace(text, pattern, ""))

        values = (
            size(words),
            length(concat_ws("", words)),
            count_ascii_chars("[#*$%&|<>]"),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
            size(array_distinct(words)),
            count_ascii_chars("[A-Z]"),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            )
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_struct(words, lines)
        ),
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns without a shuffle. All are 0 for a null or empty text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts
    the characters ``#*$%&|<>`` and ``n_capitals`` counts A-Z. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by 8-grams that occur
    more than once, including the first occurrence.
    """
    struct_col = get_unique_column_name(docs, "statistics")
    # Using a generator (explode) makes Spark compute the struct once, rather than once per field access.
    docs_with_struct = docs.withColumn(
        struct_col, explode(transform(array(text_column()), _build_statistics_column))
    )
    return docs_with_struct.withColumns(
        {field: col(struct_col)[field] for field in STATISTICS}
    ).drop(struct_col)
