"""An exact edit-distance self-join that avoids an all-pairs comparison within each group.

If a text is split into k + 1 segments, at least one is unchanged and near its original position after k edits
(Li et al., "Pass-Join", 2011). Texts therefore only need to be compared within buckets that share a segment. For
oversized buckets, such as that of a common surname, the shared segment is removed and the remainder is split again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.partitions import ensure_min_parallelism
from tillhouse.storage.scratch import materialize


def find_similar_texts(
    df: DataFrame,
    group_col: str,
    text_col: str,
    max_edits: int,
    max_bucket_size: int = 64,
    direct_pairs: int = 1_000_000,
) -> DataFrame:
    """Find all pairs of distinct texts in the same group with an edit distance of at most ``max_edits``.

    Returns ``group_col``, ``text_a``, ``text_b`` and ``distance``, with ``text_a < text_b``. Buckets with more than
    ``max_bucket_size`` texts are split until they hold at most ``direct_pairs`` pairs in total. Both thresholds affect
    performance only, never the result.
    """
    texts = materialize(
        df.select(group_col, F.col(text_col).alias("text")).dropna().distinct()
    )
    texts = ensure_min_parallelism(texts).withColumns(
        {"bucket": F.xxhash64(group_col), "rest": F.col("text")}
    )
    # Each text probes for texts of the same length or `surplus` characters shorter.
    index_df = texts.withColumn("surplus", F.lit(0))
    probe_df = texts.withColumn(
        "surplus", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    )
    matches = []
    while True:
        index_df, probe_df = _explode_segments(
            index_df, max_edits, 0
        ), _explode_segments(probe_df, max_edits, max_edits)
        # Texts that differ in at most max_edits characters all match, so splitting them further gains nothing.
        bucket_sizes = (
            index_df.filter(F.length("rest") > max_edits).groupBy("bucket").count()
        )
        oversized_buckets = materialize(
            bucket_sizes.filter(F.col("count") > max_bucket_size)
        )
        (oversized_pair_count,) = oversized_buckets.agg(
            total(F.pow("count", 2))
        ).first()
        if oversized_pair_count <= direct_pairs:
            return union_by_name(
                [
                    *matches,
                    _match_within_buckets(index_df, probe_df, group_col, max_edits),
                ]
            ).distinct()
        matches.append(
            _match_within_buckets(
                index_df.join(oversized_buckets, "bucket", "left_anti"),
                probe_df,
                group_col,
                max_edits,
            )
        )
        affix_lengths = materialize(
            _common_affix_lengths(
                index_df.join(oversized_buckets, "bucket", "left_semi")
            )
        )
        index_df, probe_df = (
            materialize(_strip_common_affixes(side, affix_lengths).distinct())
            for side in (index_df, probe_df)
        )


def _explode_segments(texts: DataFrame, max_edits: int, max_shift: int) -> DataFrame:
    """Emit one row per segment and valid shift, with the segment removed from ``rest`` and hashed into ``bucket``."""
    segment = F.col("segment")
    shift = F.col("shift")
    length_diff = F.col("surplus")
    remainder = F.col("rest")
    segments_df = texts.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    )
    segments_df = segments_df.withColumn(
        "shift", F.explode(F.sequence(F.lit(-max_shift), F.lit(max_shift)))
    )
    target_length = F.length(remainder) - length_diff
    start, end = (
        (F.floor(boundary * target_length / (max_edits + 1)) + shift).cast("int")
        for boundary in (segment, segment + 1)
    )
    # At least one unchanged segment is preceded by exactly as many edits as its index, which bounds its shift.
    is_valid_shift = (F.abs(shift) <= segment) & (
        F.abs(length_diff - shift) <= max_edits - segment
    )
    segments_df = segments_df.filter(
        is_valid_shift
        & (target_length >= 0)
        & (start >= 0)
        & (end <= F.length(remainder))
    )
    return segments_df.withColumns(
        {
            "bucket": F.xxhash64(
                "bucket",
                target_length,
                segment,
                F.substring(remainder, start + 1, end - start),
            ),
            "rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
        }
    ).select(*texts.columns)


def _common_affix_lengths(index_df: DataFrame) -> DataFrame:
    """Return the lengths of the common prefix (``head``) and suffix (``tail``) of ``rest`` for each bucket."""

    def common_prefix_length(text: Column) -> Column:
        char_matches = F.zip_with(
            F.split(F.min(text), ""),
            F.split(F.max(text), ""),
            lambda left, right: left == right,
        )
        return F.greatest(F.array_position(char_matches, False) - 1, F.lit(0)).cast(
            "int"
        )

    remainder = F.col("rest")
    return index_df.groupBy("bucket").agg(
        common_prefix_length(remainder).alias("head"),
        common_prefix_length(F.reverse(remainder)).alias("tail"),
    )


def _strip_common_affixes(texts: DataFrame, affix_lengths: DataFrame) -> DataFrame:
    """Keep the buckets listed in ``affix_lengths`` and strip their common prefix and suffix from ``rest``.

    Segments within these affixes cannot distinguish the texts. Removing the same number of characters from the same
    end of two texts never increases their edit distance.
    """
    stripped = F.substring(
        "rest", F.col("head") + 1, F.length("rest") - F.col("head") - F.col("tail")
    )
    return (
        texts.join(affix_lengths, "bucket")
        .withColumn("rest", stripped)
        .select(*texts.columns)
    )


def _match_within_buckets(
    index_df: DataFrame, probe_df: DataFrame, group_col: str, max_edits: int
) -> DataFrame:
    """Return the matching pairs in each bucket. Full texts are compared only if their shorter remainders match."""
    aliased_probe_df = probe_df.select(
        "bucket",
        group_col,
        F.col("text").alias("other"),
        F.col("rest").alias("other_rest"),
    )
    candidates = aliased_probe_df.join(index_df, ["bucket", group_col])
    may_match = (F.col("text") != F.col("other")) & (
        F.levenshtein("rest", "other_rest", max_edits) >= 0
    )
    pairs = candidates.select(
        group_col,
        F.least("text", "other").alias("text_a"),
        F.greatest("text", "other").alias("text_b"),
        F.when(may_match, F.levenshtein("text", "other", max_edits)).alias("distance"),
    )
    return pairs.filter(F.col("distance") >= 0)
