"""End-to-end tests that each corpus pipeline stage processes the output of the previous stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from taktline.llm import bpe
from tests.llm.corpus import collect_by_doc_id, generate_text
from tests.support import collect_rows

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": "str",
        "lang": "str",
        "matches": "str",
        "n_chars": pa.int64(),
    }
)
BENCHMARK_ITEM = generate_text(20, 99)


def write_corpus(folder, rows) -> str:
    records = [
        {"doc_id": doc_id, "text": text, "lang": lang, "matches": "given"}
        for doc_id, text, lang in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, SCHEMA), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = generate_text(60, 1)
    texts = {
        1: f"{generate_text(100, 2)} {passage}",
        2: f"{generate_text(100, 2)} {passage} again",
        3: f"start {passage}\n{generate_text(100, 3)}",
        4: f"{generate_text(100, 4)} {BENCHMARK_ITEM}",
        5: "12 34",
        6: None,
        7: "",
        8: generate_text(50_000, 5),
    }
    rows = [(doc_id, text, "xx") for doc_id, text in texts.items()] + [
        (1, texts[1], None),
        (None, "no id", None),
    ]
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, rows), f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.columns == SCHEMA.names for stage_df in stage_dfs)
    doc_ids_by_stage = [
        sorted(doc_id or 0 for (doc_id,) in collect_rows(stage_df, "doc_id"))
        for stage_df in stage_dfs
    ]
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 8],
        [0, 1, 3, 4, 8],
        [0, 1, 3, 4, 8],
        [0, 1, 3, 8],
    ]
    expected = {
        None: "no id",
        1: texts[1],
        3: f"start {generate_text(100, 3)}",
        8: texts[8],
    }
    decoded_df = result.withColumn(
        "text", bpe.detokenize("token_ids", bpe.load_vocabulary())
    )
    assert collect_by_doc_id(decoded_df, "text", "n_chars", "matches") == {
        i: (t, len(t), "given") for i, t in expected.items()
    }


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_null_input_produces_empty_output(
    spark, tmp_path_factory, side_by_side, rows
):
    def check(rows):
        assert (
            corpus_pipeline.run(
                spark, write_corpus(tmp_path_factory.mktemp("corpus"), rows)
            ).collect()
            == []
        )

    side_by_side(check)
