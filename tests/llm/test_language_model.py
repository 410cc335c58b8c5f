"""Test Gibbs sampling against exact enumeration, and scoring against reference counts and held-out texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_rows, ascii_lower, split_on_whitespace
from tillhouse.llm import queries
from tillhouse.llm.parcels import unpack, unpack_all
from tillhouse.llm.perplexity import score_texts
from tillhouse.llm.pitman_yor import train_pitman_yor
from tillhouse.llm.seating import (
    STRENGTH_GRID,
    sample_rates,
    sample_table_counts,
    log_stirling,
    strength_log_likelihoods,
)

BASE_SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


def tokenize(text):
    return [*split_on_whitespace(ascii_lower(text)), None]


def reference_scores(rows, training):
    counts = Counter(token for _, text in training for token in tokenize(text))
    normalizer = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((count + 0.1) / normalizer) for count in freqs
        )


def make_markov_text(seed, n_words=60):
    """Generate text from a Markov chain in which each word has two likely successors."""
    rng, words = random.Random(seed), [0]
    for _ in range(n_words):
        words.append(
            rng.randrange(150)
            if rng.random() < 0.2
            else (words[-1] * 7 + rng.choice([1, 2])) % 150
        )
    return " ".join(f"w{word}" for word in words)


@pytest.fixture(scope="module")
def training():
    return [(doc_id, make_markov_text(doc_id)) for doc_id in range(150)] + [
        (200 + n, "ha " * 900) for n in range(8)
    ]


@pytest.fixture(scope="module")
def model(documents, training):
    return train_pitman_yor(
        documents(training), burn_in=3, samples=2, cell_bytes=8000, fan_out=4
    )


def test_stirling_numbers_match_enumerated_seating_weights():
    seatings = [([], 1.0)]
    for _ in range(6):
        joined = [
            (t[:k] + [t[k] + 1] + t[k + 1 :], w * (t[k] - 0.4))
            for t, w in seatings
            for k in range(len(t))
        ]
        seatings = joined + [([*t, 1], w) for t, w in seatings]
    expected = [
        sum(weight for tables, weight in seatings if len(tables) == count)
        for count in range(7)
    ]
    assert np.exp(log_stirling(6, 0.4)[6]) == pytest.approx(expected)


@pytest.mark.parametrize("customers", [2, 9, 128, 129, 600])
@pytest.mark.parametrize("pull", [0.01, 1.0, 20.0, 300.0, 1e5])
def test_sampled_table_counts_match_conditional_distribution(customers, pull):
    counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.75)[customers] + counts * math.log(pull)
    pmf = (
        np.exp(log_weights - log_weights.max())
        / np.exp(log_weights - log_weights.max()).sum()
    )
    samples = sample_table_counts(
        np.full(20_000, customers),
        np.full(20_000, pull),
        0.75,
        np.random.default_rng(0),
    )
    assert samples.mean() == pytest.approx(
        pmf @ counts, rel=0.02 if customers <= 128 else 0.05
    )
    assert samples.std() == pytest.approx(
        math.sqrt(pmf @ (counts - pmf @ counts) ** 2), rel=0.2, abs=0.1
    )


def test_gibbs_sweeps_converge_to_exact_posterior():
    strength = 2.0
    discount = 0.6
    parent_probs = np.array([0.7, 0.1])
    customers = np.array([5, 3])
    stirling = np.exp(log_stirling(5, discount))
    weights = {
        (a, b): math.prod(strength + discount * np.arange(a + b))
        * stirling[5, a]
        * stirling[3, b]
        * 0.7**a
        * 0.1**b
        for a in range(1, 6)
        for b in range(1, 4)
    }
    rng = np.random.default_rng(1)
    tables = np.ones((20_000, 2), int)
    for _ in range(8):
        rates = (
            sample_rates(tables.sum(axis=1), strength, discount, rng)[:, None]
            * parent_probs
        )
        tables = sample_table_counts(
            np.tile(customers, 20_000), rates.ravel(), discount, rng
        ).reshape(-1, 2)
    counts = Counter(map(tuple, tables.tolist()))
    assert all(
        abs(counts[state] / 20_000 - w / sum(weights.values())) < 0.012
        for state, w in weights.items()
    )


def test_recovers_strength_parameter_from_simulated_data():
    rng = np.random.default_rng(2)
    tables = np.ones(400, int)
    for n_customers in range(1, 200):
        tables += rng.random(400) < (32 + 0.5 * tables) / (32 + n_customers)
    assert (
        STRENGTH_GRID[strength_log_likelihoods(np.full(400, 200), tables, 0.5).argmax()]
        == 32
    )


def test_counts_are_exact_with_multi_hop_routing_and_hot_cell_replication(
    documents, training, model
):
    rows = [*training, (300, "w1 never seen w2"), (301, make_markov_text(301))]
    assert model.grid.routes.hops > 1 and model.cell_tokens.max() > model.n_tokens / 3
    assert_same_rows(
        score_texts(documents(rows), model).select(BASE_SCORE_COLUMNS),
        reference_scores(rows, training),
    )


def test_scores_use_mean_sample_probabilities_that_sum_to_one(documents, model):
    ids, *columns = unpack_all([row.payload for row in model.vocabulary.collect()], 8)
    vocabulary = {token: values for token, *values in zip(ids.tolist(), *columns)}
    table_count_sums, bigrams = dict(model.tables.collect()), {}
    for cell, payload in model.bigrams.collect():
        tables = iter(unpack(table_count_sums[cell])[0] / 2)
        bigrams |= {
            (u, w): count - 0.75 * (next(tables) if count > 1 else 1)
            for u, w, count in zip(*unpack(payload))
        }

    def predict_proba(context, word):
        context_stats = vocabulary.get(context, [0] * 7)
        word_stats = vocabulary.get(word, [0] * 7)
        total = 0
        for offset, sample in zip((1, 4), model.samples):
            parent_prob = (
                sample.parent_weights(word_stats[offset + 1], word_stats[offset + 2])
                / sample.parent_total
            )
            new_table_weight = (
                sample.strength + 0.75 * context_stats[offset]
            ) * parent_prob
            total += (
                (bigrams.get((context, word), 0) + new_table_weight)
                / (sample.strength + context_stats[0])
                / 2
            )
        return total

    for context in [*list(vocabulary)[:20], -1]:
        assert sum(
            predict_proba(context, word) for word in [*vocabulary, -1]
        ) == pytest.approx(1)
    text = f"{make_markov_text(999)} unseen ha ha"
    distinct, codes, _ = model.grid.tokens(pa.array([text]))
    expected = sum(
        math.log10(predict_proba(*pair))
        for pair in zip(np.roll(distinct[codes], 1), distinct[codes])
    )
    assert score_texts(documents([(1, text)]), model).first().score == pytest.approx(
        expected
    )


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(
    documents, model
):
    text = make_markov_text(1000, 2000)
    forward, backward = sorted(
        score_texts(
            documents([(1, text), (2, " ".join(text.split()[::-1]))]), model
        ).collect()
    )
    assert forward.score > 0.55 * forward.base_score
    assert forward.perplexity < 12 and backward.perplexity > 150


def test_query_trains_on_90_percent_split(spark, medium_dir, stored):
    rows = stored("documents", "doc_id", "text")
    training = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    result = queries.lm_scoring(spark, medium_dir).cache()
    assert_same_rows(
        result.select(BASE_SCORE_COLUMNS), reference_scores(rows, training)
    )
    assert_same_rows(
        result.filter("not held_out").select("doc_id"), [row[:1] for row in training]
    )
    assert result.first().train_tokens == sum(
        len(tokenize(text)) for _, text in training
    )
    assert (
        result.filter("held_out").agg(F.sum("score") / F.sum("base_score")).first()[0]
        < 1
    )
    result.unpersist()


def test_handles_edge_cases_column_collisions_and_empty_input(documents):
    docs = documents(make_edge_case_rows(), "key", "id", "score")
    scored = score_texts(docs, train_pitman_yor(docs, burn_in=1, samples=1)).collect()
    assert_same_rows(
        [row[:4] for row in scored],
        reference_scores(make_edge_case_rows(), make_edge_case_rows()),
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    untrained = train_pitman_yor(documents([]), burn_in=1, samples=1)
    assert_same_rows(
        score_texts(documents([(1, "a b")]), untrained), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )
    assert score_texts(documents([]), untrained).isEmpty()
