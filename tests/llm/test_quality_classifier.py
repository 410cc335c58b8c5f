"""Tests for the attention classifier: gradients, attention weights and accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_rows, junk, prose
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.passages import encode_passages
from tillhouse.llm.quality_classifier import (
    GatedAttention,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)


def make_text(doc_id):
    """Generate a text of ten passages, one of which is junk if ``doc_id`` is odd."""
    junk_index = doc_id // 2 % 10 if doc_id % 2 else None
    return " ".join(
        (junk if index == junk_index else prose)(10 * doc_id + index, 64)
        for index in range(10)
    )


@pytest.fixture(scope="module")
def labels(spark):
    return spark.range(200).selectExpr("id as doc_id", "1 - id % 2 as quality")


@pytest.fixture(scope="module")
def model(documents, labels):
    return train_quality_model(
        documents([(doc_id, make_text(doc_id)) for doc_id in range(200)]), labels
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(5, 4, 3)
    network.weights = {
        name: rng.normal(size=weights.shape)
        for name, weights in network.weights.items()
    }
    passages = rng.normal(size=(9, 5))
    lengths = np.array([1, 5, 3])
    targets = np.array([1, 0, 1])

    def loss():
        return -np.log(
            np.abs(1 - targets - network.predict(passages, lengths)[0])
        ).mean()

    for name, gradient in network.gradients(passages, lengths, targets).items():
        for index in np.ndindex(gradient.shape):
            base_loss = loss()
            network.weights[name][index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            network.weights[name][index] -= 1e-7


def test_attention_locates_junk_passage_from_document_labels(documents, model):
    rows = score_quality(
        documents([(doc_id, make_text(doc_id)) for doc_id in range(300, 360)]), model
    ).collect()
    assert all(
        (row.score >= 0.7) == (row.doc_id % 2 == 0) and row.n_passages == 10
        for row in rows
    )
    assert all(
        row.top_passage == row.doc_id // 2 % 10 and row.top_attention > 0.5
        for row in rows
        if row.doc_id % 2
    )


def test_learns_labels_determined_by_single_words(documents, labels):
    def make_text_with_keyword(doc_id):
        # The predictive keywords are synthetic and look like the surrounding words.
        keyword = ["Kaluda", "tumira,", "RENOPI."][doc_id % 3] if doc_id % 2 else ""
        return (
            f"{prose(doc_id, 40 * (doc_id % 7))} {keyword} {prose(5000 + doc_id, 90)}"
        )

    docs = documents(
        [(doc_id, make_text_with_keyword(doc_id)) for doc_id in range(260)]
    )
    model = train_quality_model(docs, labels)
    assert sorted(model.lexicon.words) == ["kaluda", "renopi", "tumira"]
    assert_same_rows(
        filter_by_quality_score(docs.filter("doc_id >= 200"), model).select("doc_id"),
        zip(range(200, 260, 2)),
    )


def test_passage_encoding_is_independent_of_batching():
    texts = [text for _, text in make_edge_case_rows()]
    batch_features, lengths = encode_passages(pa.array(texts), 64)
    assert (
        batch_features
        == np.vstack(
            [encode_passages(pa.array([text], pa.string()), 64)[0] for text in texts]
        )
    ).all()
    assert lengths.min() == 1 and lengths.max() == 938


def test_query_accuracy_on_held_out_labels(spark, medium_dir):
    scored = queries.quality_classifier(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert (
        scored.filter("held_out")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
        .first()[0]
        > 0.96
    )


def test_handles_edge_cases_column_collisions_and_empty_input(documents, model):
    docs = documents(make_edge_case_rows(), "score", "other")
    scored = score_quality(docs, model)
    assert_same_rows(
        scored.filter("score between 0 and 1").select("doc_id", "other"),
        docs.select("doc_id", "other"),
    )
    assert scored.filter("doc_id in (1, 2)").select("score").distinct().count() == 1
    assert_same_rows(
        filter_by_quality_score(docs, model).select("doc_id", "score"),
        scored.filter("score >= 0.7").select("doc_id", "other"),
    )
    assert score_quality(documents([]), model).isEmpty()


def test_score_is_constant_without_both_classes_or_passage_budget(documents, labels):
    docs = documents(make_edge_case_rows())
    for model, expected_score in (
        (train_quality_model(documents([]), labels), 1.0),
        (train_quality_model(docs, labels, max_passages=0), 1.0),
        (train_quality_model(docs, labels.filter("quality = 0")), 0.0),
    ):
        assert {row.score for row in score_quality(docs, model).collect()} == {
            expected_score
        }
