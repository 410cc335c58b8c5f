"""Test decontamination against a brute-force n-gram search. All benchmark items are synthetic."""

import random
import re

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.made_up import make_edge_case_rows, ascii_lower, prose
from tillhouse.llm import queries, sql
from tillhouse.llm.decontamination import decontaminate, find_overlaps, index_benchmark
from tillhouse.llm.suffix_automaton import SuffixAutomaton

OVERLAP_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids"]


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def find_matching_spans(words, items, window):
    ngram_index = {}
    for item_id, item_words in items:
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            ngram_index.setdefault(item_words[start : start + window], set()).add(
                item_id
            )
    spans = (
        (start, start + width)
        for width in range(1, window + 1)
        for start in range(len(words) - width + 1)
    )
    return {
        (start, end): ngram_index[words[start:end]]
        for start, end in spans
        if words[start:end] in ngram_index
    }


def reference_overlaps(rows, items, window):
    for doc_id, text in rows:
        matches = find_matching_spans(
            tokenize(text),
            [(item_id, tokenize(body)) for item_id, body in items],
            window,
        )
        hit_positions = {position for span in matches for position in range(*span)}
        yield doc_id, len(tokenize(text)), len(hit_positions), sorted(
            map(str, set().union(*matches.values()) - {None})
        )


@pytest.fixture
def index_of(documents):
    return lambda items, **options: index_benchmark(
        documents(items, "id"), "doc_id", **options
    )


@pytest.mark.parametrize("seed", range(40))
def test_suffix_automaton_matches_brute_force(seed):
    rng = random.Random(seed)
    items = [
        (item_id, tuple(rng.choices(range(3), k=rng.randrange(12))))
        for item_id in range(rng.randrange(8))
    ]
    words = tuple(rng.choices(range(4), [5, 5, 5, 1], k=300))
    window = rng.randrange(1, 7)
    actual = {
        (start, end): item_ids
        for start, end, item_ids in SuffixAutomaton(items, window).windows(words)
    }
    assert actual == find_matching_spans(words, items, window)


def test_partitioned_index_matches_single_index(documents, index_of):
    rng = random.Random(1)

    def random_text(low, high):
        return "".join(
            rng.choices(
                ["a ", "A, ", "é-", "b_", "c\n", "7 "], k=rng.randrange(low, high)
            )
        )

    items = [(i, random_text(3, 9)) for i in range(12)]
    rows = [(doc_id, random_text(0, 60)) for doc_id in range(80)]
    index = index_of(items, window=4)
    partitioned_index = index_of(items, window=4, part_bytes=100)
    assert len(partitioned_index.parts) > 2
    assert_same_rows(
        find_overlaps(documents(rows), index).select(OVERLAP_COLUMNS),
        reference_overlaps(rows, items, 4),
    )
    assert_same_rows(
        find_overlaps(documents(rows), partitioned_index),
        find_overlaps(documents(rows), index),
    )
    cleaned = decontaminate(documents(rows), index, max_coverage=1).collect()
    assert_same_rows(
        decontaminate(documents(rows), partitioned_index, max_coverage=1), cleaned
    )
    assert len(cleaned) > 30 and not any(
        n_hit for _, _, n_hit, _ in reference_overlaps(cleaned, items, 4)
    )


def test_removes_matching_spans_and_preserves_remaining_text(documents, index_of):
    index = index_of([(1, "one two three four"), (2, "left right")], window=3)
    rows = [
        (1, "Né 😀 ONE, two; three! and so on"),
        (2, "one two and three"),
        (3, "one two three four five"),
        (4, "a b c left two three four right"),
        (5, None),
    ]
    docs = documents(rows).selectExpr("*", "-1 as size")
    expected = [
        (1, "Né 😀 ! and so on", 16),
        (2, "one two and three", -1),
        (5, None, -1),
    ]
    assert_same_rows(decontaminate(docs, index, length="size"), expected)


def test_query_matches_sql(spark, medium_dir):
    result = queries.decontamination(spark, medium_dir)
    assert_matches_sql(result, sql.BENCHMARK_OVERLAP_SQL, medium_dir)
    assert not result.filter("contaminated").isEmpty()


def test_handles_edge_cases_column_collisions_and_empty_input(documents, index_of):
    items = [
        (10, prose(8, 15)),
        (9, prose(8, 12)),
        (9, "ONE!"),
        (9, "one"),
        (None, prose(6, 900)),
        (3, None),
        (4, "?"),
    ]
    docs = documents(make_edge_case_rows(), "spans", "n_hit")
    assert_same_rows(
        find_overlaps(docs, index_of(items)).select(OVERLAP_COLUMNS),
        reference_overlaps(make_edge_case_rows(), items, 10),
    )
    assert_same_rows(decontaminate(docs, index_of([])), docs)
    assert find_overlaps(documents([]), index_of(items)).isEmpty()
