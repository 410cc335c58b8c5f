"""Test the corpus pipeline stages on synthetic documents with known defects and on edge-case input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_rows, junk, prose

BENCHMARK_ITEM = "Which of these twelve made up words would never be in any corpus"


@pytest.fixture(scope="module")
def corpus_dir(spark, documents, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, (junk if doc_id % 4 == 0 else prose)(doc_id, 120))
        for doc_id in range(120)
    ]
    rows += [
        (200, prose(1, 120)),
        (201, prose(2, 118)),
        (202, f"{prose(202, 90)} {BENCHMARK_ITEM} {prose(203, 60)}"),
        (204, "too short"),
        (205, None),
        (206, f"{prose(206, 30)} " * 4),
    ]
    documents(rows).withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.range(120).selectExpr(
        "id as doc_id", "int(id % 4 != 0) as quality"
    ).write.parquet(f"{path}/labels.parquet")
    documents([(1, BENCHMARK_ITEM)]).toDF("item_id", "text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_removes_known_defects_and_keeps_clean_documents(spark, corpus_dir):
    expected = [(doc_id, prose(doc_id, 120)) for doc_id in range(120) if doc_id % 4]
    expected.append((202, f"{prose(202, 90)}  {prose(203, 60)}"))
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "text"), expected
    )


def test_classifier_rejects_junk_without_quality_rules(spark, documents, corpus_dir):
    filtered_df = corpus_pipeline.apply_quality_classifier(
        spark, documents([(1, junk(501, 99)), (2, prose(502, 99))]), corpus_dir
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, documents, corpus_dir, name, stage
):
    docs = documents(
        make_edge_case_rows(), "kept", "score", "key", "spans", "token_ids", "n_words"
    )
    result = stage(spark, docs, corpus_dir)
    assert result.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]
    assert [row.doc_id for row in result.collect()].count(8) == (
        1 if name == "jaccard_join" else 2
    )
    assert stage(spark, docs.limit(0), corpus_dir).isEmpty()
