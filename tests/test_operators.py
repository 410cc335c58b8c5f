"""Tests comparing the generic operators to brute force, with thresholds lowered to exercise the hot-key paths."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import HUGE_ID
from tillhouse.operators.apply import apply_to_groups, apply_to_rows
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.heavy_hitters import find_heavy_hitters
from tillhouse.operators.joins import (
    anti_join,
    left_join_fill_zero,
    semi_join,
    tiled_join,
)
from tillhouse.operators.ordering import (
    SUM,
    with_row_number,
    with_quantile_scores,
    with_running_aggregates,
    sort_order,
)
from tillhouse.operators.partitions import repeat_rows
from tillhouse.operators.similarity import find_similar_texts


@pytest.fixture
def chance():
    return random.Random(7)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_semi_anti_and_zero_filling_joins(spark):
    left = spark.createDataFrame(
        [("a", 1), (None, 2), ("c", None)], "name string, key int"
    )
    right = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    assert_same_rows(semi_join(left, right, "key"), [("a", 1)])
    assert_same_rows(anti_join(left, right, "key"), [(None, 2), ("c", None)])
    joined = left_join_fill_zero(left, right.groupBy("key").count(), "key")
    assert_same_rows(joined, [(1, "a", 2), (2, None, 0), (None, "c", 0)])


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left = [(1, i) for i in range(60)] + [(2, 0), (3, 0), (None, 0)]
    right = [(1, i) for i in range(45)] + [(2, 5), (2, 6), (None, 0)]
    joined = tiled_join(
        spark.createDataFrame(left, ["k", "a"]),
        spark.createDataFrame(right, ["k", "b"]),
        "k",
        8,
    )
    assert_same_rows(
        joined,
        [
            (k, a, b)
            for k, a in left
            for right_key, b in right
            if k == right_key and k is not None
        ],
    )
    assert max_partition_fraction(joined) < 0.5


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = {"none": 0, "few": 3, "exact": 10, "flood": 1003}
    repeated = repeat_rows(
        spark.createDataFrame(counts.items(), "name string, times bigint"),
        "times",
        portion=10,
    )
    assert Counter(row.name for row in repeated.collect()) == +Counter(counts)
    assert max_partition_fraction(repeated) < 0.5


def test_row_numbers_and_running_sums_span_range_partitions(spark, chance, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        }
    )
    rows = [
        (chance.choice([1, 1, 1, 2, None]), position, chance.choice([None, -3, 5]))
        for position in range(300)
    ]
    df = spark.createDataFrame(
        chance.sample(rows, len(rows)), "grp int, place int, value int"
    )

    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    numbered = with_row_number(
        df, sort_order({"grp": "desc", "place": "asc"}), "number"
    )
    assert_same_rows(
        numbered,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )

    expected = []
    for group in (1, 2, None):
        group_rows = [row for row in rows if row[0] == group]
        values = [row[2] for row in group_rows]
        sums = accumulate(
            values, lambda acc, value: acc if value is None else (acc or 0) + value
        )
        expected += [(*row, running_sum) for row, running_sum in zip(group_rows, sums)]
    assert_same_rows(
        with_running_aggregates(
            df, SUM, {"sum": F.col("value")}, [F.col("place")], restart_by="grp"
        ),
        expected,
    )


def test_sort_order_rejects_unknown_direction():
    with pytest.raises(ValueError, match="downwards"):
        sort_order({"id": "downwards"})


@pytest.mark.parametrize(
    "values",
    [[4], [1, 2], [3] * 9 + [5], list(range(23)), [0, 0, 0, 1, 1, 2, 2, 2, 2, 9]],
)
def test_quantile_scores(spark, values):
    scored = with_quantile_scores(
        spark.createDataFrame([(v,) for v in values], "v int"),
        {"score": F.col("v")},
        levels=5,
    )
    assert_same_rows(
        scored,
        [
            (v, 1 + 5 * sum(other < v for other in values) // len(values))
            for v in values
        ],
    )


@pytest.mark.parametrize("hot_key_rows", [10**6, 60])
@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join(spark, chance, settings, direction, hot_key_rows):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 9,
        }
    )
    rows, events = (
        [
            (
                chance.choice([1, 1, 1, 1, 2, 2, 3, 4, None]),
                chance.choice([*range(40), None]),
            )
            for _ in range(count)
        ]
        for count in (300, 25)
    )
    rows += [(1, 20)] * 150

    def find_nearest_event_time(key, time):
        times = [
            event_time
            for event_key, event_time in events
            if event_key == key and None not in (key, time, event_time)
        ]
        if direction == "backward":
            return max(
                (event_time for event_time in times if event_time <= time), default=None
            )
        return min(
            (event_time for event_time in times if event_time >= time), default=None
        )

    left = spark.createDataFrame(rows, "k int, time int")
    right = spark.createDataFrame(events, "k int, at int")
    joined = as_of_join(left, right, "k", "time", "at", direction, hot_key_rows)
    assert_same_rows(
        joined, [(key, time, find_nearest_event_time(key, time)) for key, time in rows]
    )


def test_connected_components_handle_long_chains_and_large_stars(spark, chance):
    nodes = chance.sample(range(-500, 500), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(ring + ring[:1]),
        (HUGE_ID, HUGE_ID),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        find_component_roots(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )


@pytest.mark.parametrize(("max_edits", "bucket_texts"), [(2, 10**6), (2, 4), (1, 4)])
def test_find_similar_texts_returns_all_matching_pairs(
    spark, chance, max_edits, bucket_texts
):
    def make_random_word(max_length):
        return "".join(chance.choices("abé\U0001f381", k=chance.randint(0, max_length)))

    texts = {(chance.choice("xxy"), make_random_word(7)) for _ in range(150)}
    texts |= {
        ("x", f"{make_random_word(2)} common {make_random_word(2)}") for _ in range(60)
    }
    expected = [
        (group, a, b, edit_distance(a, b))
        for (group, a), (other_group, b) in combinations(sorted(texts), 2)
        if group == other_group and edit_distance(a, b) <= max_edits
    ]
    df = spark.createDataFrame(
        [*texts, ("x", None), (None, "a")], "grp string, name string"
    )
    assert_same_rows(
        find_similar_texts(df, "grp", "name", max_edits, bucket_texts, direct_pairs=0),
        expected,
    )


def test_find_similar_texts_scales_to_long_common_prefix(spark, chance):
    prefix = "".join(chance.choices("abé\U0001f381", k=1500))
    suffixes = sorted({"".join(chance.choices("klmnop", k=6)) for _ in range(150)})
    df = spark.createDataFrame(
        [("x", prefix + suffix) for suffix in suffixes], "grp string, name string"
    )
    distances = {(a, b): edit_distance(a, b) for a, b in combinations(suffixes, 2)}
    expected = [
        ("x", prefix + a, prefix + b, distance)
        for (a, b), distance in distances.items()
        if distance <= 2
    ]
    assert_same_rows(find_similar_texts(df, "grp", "name", 2, direct_pairs=0), expected)


def test_heavy_hitter_estimates_are_within_error_bound(spark, chance, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 200})
    rows = [
        (int(chance.paretovariate(0.3)) % 10**9, chance.randint(1, 9))
        for _ in range(8000)
    ]
    weights = Counter()
    for key, weight in rows:
        weights[key] += weight
    df = spark.createDataFrame(
        [*rows, (None, 10**6), (1, -(10**6)), (2, None)], "k bigint, w int"
    )
    actual = {
        row.k: row
        for row in find_heavy_hitters(df, "k", "w", share=0.03, error=0.01).collect()
    }

    total = weights.total()
    assert {key for key in weights if weights[key] >= 0.03 * total} <= set(actual)
    assert all(
        row.total == total and 0 <= weights[key] - row.estimate <= 0.01 * total
        for key, row in actual.items()
    )
    assert all(weights[key] >= 0.02 * total for key in actual)
    assert any(row.estimate < weights[key] for key, row in actual.items())


def test_apply_to_rows_passes_exact_values(spark):
    df = spark.createDataFrame(
        [(HUGE_ID, "a"), (None, "b")], "number bigint, text string"
    ).coalesce(1)
    result = apply_to_rows(
        df,
        lambda number, text: [repr(number), text],
        df.columns,
        "seen",
        "array<string>",
    )
    assert [row.seen for row in result.collect()] == [
        [str(HUGE_ID), "a"],
        ["None", "b"],
    ]


def test_apply_to_groups_passes_full_groups_unless_merge_is_given(spark):
    df = spark.range(1000, numPartitions=4).select(
        F.lit("hot").alias("k"), (F.col("id") % 7).alias("v")
    )
    assert collect_rows(apply_to_groups(df, "k", "v", len, "seen", "int")) == [
        ("hot", 1000)
    ]
    assert collect_rows(
        apply_to_groups(df, "k", "v", len, "seen", "int", merge=sum)
    ) == [("hot", 1000)]
    assert collect_rows(
        apply_to_groups(df, "k", "v", len, "most_at_once", "int", merge=max)
    ) == [("hot", 250)]
