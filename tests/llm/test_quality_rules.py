"""Check text statistics against a brute-force reference, and the decision list against known rules and held-out labels."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import make_edge_case_rows, junk, prose, split_on_whitespace
from tillhouse.llm import queries
from tillhouse.llm.corpus import sample_labelled_texts, read_table
from tillhouse.llm.quality_rules import (
    Condition,
    DecisionList,
    fit_decision_list,
    evaluate_rules,
    filter_by_rules,
    learn_rules,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SYMBOL_RULES = DecisionList(
    ((Condition("symbol_share", True, 0.1),), (Condition("n_words", True, 1000),))
)


def reference_base_statistics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_brute_force(documents):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "a\n", "#\t", "\n"], k=rng.randrange(60))))
        for n in range(200)
    ]
    rows += make_edge_case_rows()
    assert_same_rows(
        evaluate_rules(documents(rows), SYMBOL_RULES).select(BASE_COLUMNS),
        [reference_base_statistics(*row) for row in rows],
    )


def test_query_computes_full_text_statistics_without_python_udfs(
    spark, medium_dir, stored
):
    result = queries.quality_rules(spark, medium_dir)
    assert_same_rows(
        result.select(BASE_COLUMNS),
        [
            reference_base_statistics(*row)
            for row in stored("documents", "doc_id", "text")
        ],
    )
    assert result.filter("base_failed and kept").isEmpty()
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_base_thresholds_are_inclusive(documents):
    def make_text_with_repeat(n_words):
        return " ".join(
            ["a b c d e"] * 2 + [f"w{index}" for index in range(n_words - 10)]
        )

    rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h i j"),
        (3, make_text_with_repeat(50)),
        (4, make_text_with_repeat(49)),
    ]
    kept_by_doc_id = dict(
        collect_rows(
            evaluate_rules(documents(rows), SYMBOL_RULES).select("doc_id", "kept")
        )
    )
    assert kept_by_doc_id == {1: False, 2: True, 3: True, 4: False}


def test_reports_first_matching_rule(documents):
    evaluated = evaluate_rules(
        documents([(1, junk(1, 2000)), (2, prose(2, 2000)), (3, prose(3, 50))]),
        SYMBOL_RULES,
    )
    assert_same_rows(
        evaluated.select("doc_id", "rule"),
        [(1, "symbol_share > 0.1"), (2, "n_words > 1000"), (3, None)],
    )


def test_sequential_covering_learns_conjunction_and_prunes_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "abcd"}
    targets = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    decision_list = fit_decision_list(
        features, targets ^ (rng.random(4000) < 0.02), min_precision=0.8, min_support=10
    )
    rule_masks = [
        np.all([cond.holds(features[cond.feature]) for cond in rule], axis=0)
        for rule in decision_list.rules
    ]
    assert (np.any(rule_masks, axis=0) == targets).mean() > 0.99
    assert sum(map(len, decision_list.rules)) <= 14


def test_rules_generalize_to_held_out_labels(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    labels = read_table(spark, large_dir, "labels")
    rules = learn_rules(docs, labels.filter("doc_id % 4 != 0"), max_examples=1500)
    evaluated = evaluate_rules(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), rules
    )
    assert (
        evaluated.agg(
            F.avg((F.col("rule").isNull() == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark, documents):
    docs = documents([(doc_id, "text") for doc_id in range(900)])
    labels = spark.range(2000).selectExpr("id as doc_id", "id % 3 as quality")
    sample = collect_rows(sample_labelled_texts(docs, labels, "quality", 50))
    assert len(sample) == 50
    assert_same_rows(
        sample_labelled_texts(
            docs.repartition(7), labels.repartition(3), "quality", 50
        ),
        sample,
    )


def test_handles_edge_case_labels_and_empty_input(spark, documents):
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (8, 1), (9, 1), (None, 0), (4, None), (2, 0)],
        "doc_id long, quality int",
    )
    assert len(learn_rules(documents(make_edge_case_rows()), labels).rules) == 1
    assert learn_rules(documents([]), labels).rules == ()
    assert learn_rules(documents(make_edge_case_rows()), labels.limit(0)).rules == ()
    assert evaluate_rules(documents([]), DecisionList(())).isEmpty()


def test_colliding_columns_are_replaced_by_evaluation_and_preserved_by_filtering(
    documents,
):
    docs = documents([(1, prose(1, 30)), (2, junk(2, 30))], "kept", "N_WORDS", "other")
    assert_same_rows(
        evaluate_rules(docs, SYMBOL_RULES).select("kept", "n_words", "other"),
        [(True, 30, "extra"), (False, 30, "extra")],
    )
    assert_same_rows(filter_by_rules(docs, SYMBOL_RULES), docs.filter("doc_id = 1"))
