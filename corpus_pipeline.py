"""Pipeline that turns raw documents into training tokens using five stages from :mod:`taktline.llm`.

Each stage takes the Spark session, the previous stage's output and the input folder. All stages except the
last preserve the input columns. Each result is written to Parquet and read back, so losing an executor
never causes an earlier stage to be recomputed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from taktline.execution import resolve_output_dir
from taktline.llm.bpe import load_vocabulary, with_token_ids
from taktline.llm.decontamination import drop_contaminated
from taktline.llm.jobs import train_corpus_language_network, read_corpus_table
from taktline.llm.language import filter_by_language_score
from taktline.llm.near_duplicates import drop_near_duplicates
from taktline.llm.repeated_passages import remove_repeated_passages


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability is below 0.5.

    The classifier is trained on the ``lang`` column. If no document is labeled, all documents with letters are kept.
    """
    return filter_by_language_score(docs, train_corpus_language_network(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, per group of exact or near duplicates. Rows with no ID are kept."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and recompute ``n_chars``.

    Rows are never dropped, even if all of their text is removed.
    """
    deduped_df = remove_repeated_passages(docs, report=False)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``folder``. Null text never matches."""
    return drop_contaminated(docs, read_corpus_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    return with_token_ids(docs, load_vocabulary()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes a new subfolder of ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.
    """
    output = resolve_output_dir(spark, output, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
