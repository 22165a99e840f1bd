"""Jobs that run each operator with its production settings on the Parquet tables in an input folder.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic: both 0 or 1),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text). When an operator's output is
as large as the corpus, the job returns a hash of that output instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    btrim,
    col,
    crc32,
    ifnull,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    to_json,
    trim,
)

from taktline.execution import materialize
from taktline.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    lm_scoring,
    near_duplicates,
    quality_model,
    quality_rules,
    repeated_passages,
)
from taktline.llm.chat_layouts import collect_turns
from taktline.llm.chat_template import with_formatted_chat
from taktline.llm.license_signatures import BASE_SIGNATURES
from taktline.llm.text_statistics import STATISTICS, with_text_statistics
from taktline.sources.tables import table_path

TOXIC, POOR, GOOD = 0, 1, 2


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the input folder."""
    return spark.read.parquet(table_path(folder, table_name))


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``n_folds`` folds assigned by hashing ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % n_folds == 2


def train_corpus_language_network(docs: DataFrame) -> language.ByteNetwork:
    """Train the language identification network on three quarters of the corpus, using ``lang`` as the label."""
    return language.fit_language_network(docs.filter(~held_out(4)))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade on the ordinal scale toxic, poor, good.

    A document is marked as kept if it is more likely good than not. Training grades are derived from the labels;
    a label whose grade cannot be determined because of nulls yields a null grade.
    """
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    grade_expr = f"CASE WHEN toxic > 0 THEN {TOXIC} WHEN toxic = 0 THEN decode(quality > 0, true, {GOOD}, false, {POOR}) END"
    model = quality_model.fit_quality_model(
        docs, labels.selectExpr("doc_id", f"{grade_expr} AS grade")
    )
    return quality_model.with_grades(docs, model, GOOD).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return near_duplicates.find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    ).drop("n_rows")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and locate the matches, allowing one edit per ten characters."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_benchmark_matches(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "to_json(matches) AS matches",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining text."""
    cleaned = repeated_passages.remove_repeated_passages(
        read_corpus_table(spark, folder, "documents")
    )
    normalized_text = trim(
        regexp_replace(ifnull("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's text statistics and apply filter rules learned from the quality labels."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    statistics = materialize(with_text_statistics(docs).select("doc_id", *STATISTICS))
    rules = quality_rules.learn_rules(
        statistics.join(labels.selectExpr("doc_id", "quality > 0 AS good"), "doc_id")
    )
    verdicts = quality_rules.with_verdicts(statistics, rules)
    return verdicts.select(
        "doc_id", *STATISTICS[:5], "base_failed", "kept", "rejected_by"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, plus the count and positions of its ``BASE_SIGNATURES`` matches."""
    scanned = licenses.with_licenses(read_corpus_table(spark, folder, "documents"))
    base_detections = F.filter(
        "detections", lambda detection: detection["signature"] < len(BASE_SIGNATURES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join(
            sort_array(array_union(base_detections["label"], "licenses")), ","
        ).alias("labels"),
        "score",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the assistant spans as its loss mask."""
    return with_formatted_chat(
        collect_turns(read_corpus_table(spark, folder, "conversations"))
    ).drop("turns")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a language model and a unigram baseline.

    Both are trained on the same six sevenths of the corpus.
    """
    docs = read_corpus_table(spark, folder, "documents")
    scored = lm_scoring.score_documents(
        docs, lm_scoring.fit_language_model(docs.filter(~held_out(7)))
    )
    return scored.select("doc_id", held_out(7).alias("held_out"), *scored.columns[1:])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the corpus is held out for evaluating the predictions."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = language.with_language(docs, train_corpus_language_network(docs))
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 hashes of its token IDs and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    return bpe.with_token_ids(
        docs, bpe.load_vocabulary(tokenizer), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = (
    quality_grades,
    near_duplicate_groups,
    benchmark_contamination,
    repeated_passage_removal,
    quality_rule_verdicts,
    license_findings,
    formatted_conversations,
    language_model_scores,
    document_languages,
    token_round_trip,
)
