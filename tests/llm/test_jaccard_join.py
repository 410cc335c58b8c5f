"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.made_up import (
    make_edge_case_rows,
    ascii_lower,
    prose,
    split_on_whitespace,
)
from tillhouse.llm import queries, sql
from tillhouse.llm.count_tree import CountTree
from tillhouse.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_links,
)
from tillhouse.llm.shingles import SimilarityJoinConfig

SMALL_LIMITS_LAYOUT = SimilarityJoinConfig(
    shard_bytes=8000,
    fan_out=5,
    probe_every=3,
    hot_probes=8,
    crowd=6,
    chunk_shingles=3000,
)
NO_DENSE_GROUPS_LAYOUT = SimilarityJoinConfig(crowd=10**9, chunk_shingles=5000)


def make_shingle_set(text, width=5):
    words = split_on_whitespace(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_groups(rows, width=5, min_percent=75):
    sets = [make_shingle_set(text, width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= min_percent * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return [
        (row[0], len(shingles), root)
        for row, shingles, root in zip(rows, sets, min_ids)
    ]


def make_near_threshold_rows():
    """Return shuffled rows of edited copies, overlapping sliding windows and short texts that share a passage."""
    rng, texts = random.Random(3), []
    for seed, n_copies in enumerate([90, 25, 6, 3, 2, 2]):
        for _ in range(n_copies):
            words = prose(seed, 60).split()
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                words[rng.randrange(60)] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    texts += [
        " ".join(prose(50, 400).split()[start : start + 60])
        for start in range(0, 300, 7)
    ]
    texts += [
        f"{prose(60, 50)} {prose(100 + i, rng.randrange(5, 25))}" for i in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


@pytest.mark.parametrize(
    "layout", [SimilarityJoinConfig(), SMALL_LIMITS_LAYOUT, NO_DENSE_GROUPS_LAYOUT]
)
def test_groups_match_brute_force_for_each_layout(documents, layout):
    rows = make_near_threshold_rows()
    assert_same_rows(
        jaccard_groups(documents(rows), layout=layout), brute_force_groups(rows)
    )


def test_links_all_distinct_similar_sets_and_only_counts_duplicates(documents):
    rows = make_near_threshold_rows() + [
        (900, None),
        (901, " "),
        (902, "a b"),
        (903, "A  b"),
    ]
    sets = {doc_id: make_shingle_set(text) for doc_id, text in rows}
    min_ids = {s: doc_id for doc_id, s in sorted(sets.items(), reverse=True) if s}

    def is_similar(left, right):
        return bool(left) and 4 * len(left & right) >= 3 * len(left | right)

    members, pairs = jaccard_links(documents(rows), layout=SMALL_LIMITS_LAYOUT)
    n_links = {
        doc_id: sum(is_similar(s, other) for other in sets.values()) - bool(s)
        for doc_id, s in sets.items()
    }
    assert_same_rows(
        members, [(n, len(s), min_ids.get(s, n), n_links[n]) for n, s in sets.items()]
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(sorted(min_ids, key=min_ids.get), 2)
        if is_similar(a, b)
    ]
    assert_same_rows(
        pairs,
        [
            (min_ids[a], min_ids[b], len(a & b), len(a & b) / len(a | b))
            for a, b in similar_pairs
        ],
    )


def test_custom_shingle_width_and_threshold(documents):
    rng = random.Random(5)
    rows = [
        (n, " ".join(rng.choices("abcdefghij", k=rng.randrange(12))))
        for n in range(250)
    ]
    assert_same_rows(
        jaccard_groups(
            documents(rows), width=2, min_percent=45, layout=SMALL_LIMITS_LAYOUT
        ),
        brute_force_groups(rows, 2, 45),
    )


def test_similarity_threshold_is_inclusive(documents):
    rows = [
        (1, "a b c d e f g"),
        (2, "A B C D E F G H"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (5, "a b"),
        (6, "a  B"),
    ]
    assert_same_rows(
        jaccard_groups(documents(rows)),
        [(1, 3, 1), (2, 4, 1), (3, 2, 3), (4, 3, 4), (5, 1, 5), (6, 1, 5)],
    )


def test_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.jaccard_join(spark, medium_dir), sql.JACCARD_GROUPS_SQL, medium_dir
    )


def test_handles_edge_cases_column_collisions_and_empty_input(documents):
    docs = documents(make_edge_case_rows(), "key", "root", "component_id")
    assert_same_rows(jaccard_groups(docs), brute_force_groups(make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "key"),
        [(n, "extra") for n in [*range(1, 10), 9, None, -(2**63)]],
    )
    assert jaccard_groups(documents([])).isEmpty()


def test_count_tree_prunes_most_candidates_without_false_negatives():
    rng = np.random.default_rng(0)
    bases = rng.integers(-(2**62), 2**62, (60, 100))
    sets = [base[rng.random(100) < 0.88] for base in bases for _ in range(10)]
    tree = CountTree(sets, np.array([len(s) for s in sets]), 75)
    n_candidates = 0
    for query in range(0, 600, 7):
        candidates, s = set(tree.candidates(query, np.ones(600, bool))), set(
            sets[query]
        )
        assert candidates >= {
            n
            for n, other in enumerate(map(set, sets))
            if 4 * len(s & other) >= 3 * len(s | other)
        }
        n_candidates += len(candidates)
    assert n_candidates <= 10 * 86
