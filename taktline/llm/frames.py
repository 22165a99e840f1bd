"""How the operators hand texts to NumPy, a bounded portion at a time."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taktline.llm.arrays import chunk_by_size

# Texts are handled this many bytes at a time, which bounds the working arrays of a task.
CHUNK_BYTES = 1 << 20

Columns = Mapping[str, Any]


def text_column(source: Column | str = "text") -> Column:
    """A column of texts as valid UTF-8, with null as empty."""
    return coalesce(make_valid_utf8(source), lit("")).alias("text")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and ``text``, of the rows that have an id."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text_column()).where(
        "doc_id IS NOT NULL"
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema in which a task must return columns that are declared as ``ddl``."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def compute_text_columns(
    function: Callable[..., Columns],
    ddl: str,
    *more: Column,
    source: Column | str = "text",
    portion_bytes: int = CHUNK_BYTES,
) -> dict[str, Column]:
    """The columns ``ddl``, as ``function(texts, *more)`` computes them from Arrow arrays, one value per text."""
    schema = ddl_to_arrow_schema(ddl)

    def by_portions(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for part in chunk_by_size(
                pc.binary_length(arrays[0]).to_numpy(), portion_bytes
            ):
                yield pa.RecordBatch.from_pydict(
                    function(*(array[part] for array in arrays)), schema
                ).to_struct_array()

    result = arrow_udf(by_portions, ddl)(text_column(source), *more)
    return {name: result[name] for name in schema.names}


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's rows, about ``PORTION_BYTES`` of ``text`` at a time."""
    for batch in batches:
        yield from (
            batch[part]
            for part in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            )
        )


def flat_map_texts(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Any number of rows ``ddl`` for each portion of ``rows``, whose ``text`` is never null."""
    schema = ddl_to_arrow_schema(ddl)

    def by_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(function(portion), schema)
            for portion in iter_text_chunks(batches)
        )

    return rows.mapInArrow(by_portions, ddl)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """A name for a working column that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name
