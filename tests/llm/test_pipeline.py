"""End-to-end and per-stage edge case tests for the corpus pipeline."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import collect_by_doc_id, documents, random_words
from tests.llm.test_odd_rows import OPERATORS, make_edge_case_documents
from wickline.llm.bpe import decode_documents, load_vocabulary

QUESTION = random_words("question", 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(QUESTION))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean_texts = {
        n: " ".join(random_words(n, 200, ("xa", "xb")[n % 2])) for n in range(10)
    }
    clean_texts[10] = " ".join(random_words(10, 200_000))
    rows = [(n, text, ("xa", "xb")[n % 2]) for n, text in clean_texts.items()]
    rows += [
        (20, "404 500"),
        (21, None),
        (22, clean_texts[0]),
        (23, f"{clean_texts[2]} kati"),
    ]
    rows += [(24, random_words(24, 50) + QUESTION[:15] + ["kati"] + QUESTION[16:])]
    # Dummy password, not a real credential.
    prefix = " ".join(random_words(25, 100))
    rows += [(25, f"{prefix} password=made-up-123", None)]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")

    result = collect_by_doc_id(
        decode_documents(corpus_pipeline.run(spark, folder), load_vocabulary())
    )
    texts = {doc_id: row.decoded.decode() for doc_id, row in result.items()}
    assert texts == clean_texts | {25: f"{prefix} password=[SECRET]"}
    assert all(row.lossless for row in result.values())
    assert (result[25].lang, result[25].n_chars) == ("xa", len(texts[25]))


@pytest.mark.parametrize(
    "name, kept", [*zip(dict(corpus_pipeline.STAGES), [8, 7, 14, 14, 14])]
)
def test_stage_preserves_columns_and_handles_edge_case_and_empty_input(
    spark, folder, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    colliding_columns = [*OPERATORS.keys() - {"token_ids"}, "score"]
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(colliding_columns, lit("mine"))
    )
    result_df = stage(spark, docs, folder)
    assert result_df.dtypes == docs.dtypes or name == "byte_bpe"
    assert (
        result_df.select(colliding_columns).collect()
        == [("mine",) * len(colliding_columns)] * kept
    )
    assert stage(spark, docs.limit(0), folder).collect() == []
