"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_rows

# Covers null, empty and whitespace-only text, unusual Unicode spaces and letters, and a very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !!",
    "nul\0inside and\xa0no　ASCII\x85space\x1c",
    "İstanbul ǅ ẞ É é é 😀 中文",
    "w" * 70_000,
)


def generate_words(count: int, seed: int, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(count)]


def generate_text(count: int, seed: int, vocabulary: int = 100_000) -> str:
    return " ".join(generate_words(count, seed, vocabulary))


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with up to three partitions from a mapping or from pairs."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    doc_ids = [row[0] for row in rows]
    doc_texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(doc_texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add literal columns with the given names, plus one whose name requires quoting."""
    return docs.withColumns(dict.fromkeys([*names, "odd `name`.x"], lit("given")))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = collect_rows(df, "doc_id", *columns)
    values_by_id = {
        doc_id: values[0] if len(values) == 1 else tuple(values)
        for doc_id, *values in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def read_stored_column(directory: str, table: str, column: str) -> dict:
    """Read a column of a Parquet table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(os.path.join(directory, f"{table}.parquet"))
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )
