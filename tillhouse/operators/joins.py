"""Joins that handle skewed join keys.

No broadcast hints are used. Spark broadcasts a side when its measured size allows it and otherwise shuffles both,
in which case adaptive query execution (AQE) splits skewed partitions across multiple tasks.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import quoted
from tillhouse.session import get_shuffle_partitions

Keys = str | Sequence[str]


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` that was aggregated by those keys.

    Spark would reuse the aggregation's partitioning for this join, which prevents AQE from splitting skewed
    partitions. Wrapping the keys in a no-op expression forces a separate exchange for ``lookup_df``, at no extra
    cost when it is small enough to broadcast.
    """
    keys = to_key_list(on)
    return df.join(
        lookup_df.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, on: Keys, unique: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose key occurs at least once in ``other_df``. Null keys never match.

    Set ``unique`` when ``other_df`` has one row per key to skip the deduplication shuffle. It does not affect the
    result.
    """
    if unique:
        return df.join(other_df, to_key_list(on), "left_semi").select(
            *map(quoted, df.columns)
        )
    return lookup(
        df, other_df.select(*to_key_list(on)).distinct(), on, "left_semi"
    ).select(*map(quoted, df.columns))


def anti_join(df: DataFrame, other_df: DataFrame, on: Keys) -> DataFrame:
    """Return the rows of ``df`` whose key does not occur in ``other_df``, including rows with a null key."""
    return lookup(
        df, other_df.select(*to_key_list(on)).distinct(), on, "left_anti"
    ).select(*map(quoted, df.columns))


def replace_keys(
    target_df: DataFrame,
    updates_df: DataFrame,
    on: Keys,
    changed_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing all rows of each changed key.

    A changed key with no rows in ``updates_df`` is deleted. Columns missing from either side are filled with nulls.
    """
    unchanged_df = anti_join(
        target_df, updates_df if changed_keys is None else changed_keys, on
    )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


def with_match_flag(
    df: DataFrame, other_df: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the row's key is in ``other_df``. Duplicate keys cause no fan-out."""
    distinct_keys = (
        other_df.select(*to_key_list(on)).distinct().withColumn(flag_col, F.lit(True))
    )
    return (
        lookup(df, distinct_keys, on, "left")
        .fillna({flag_col: False})
        .select(*map(quoted, df.columns), flag_col)
    )


def left_join_fill_zero(df: DataFrame, measures_df: DataFrame, on: Keys) -> DataFrame:
    """Left join the aggregated ``measures_df`` and fill missing measures with 0. Nulls in ``df`` are preserved."""
    measure_cols = [name for name in measures_df.columns if name not in to_key_list(on)]
    return lookup(df, measures_df, on, "left").withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in measure_cols}
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe equality. Each key column appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in to_key_list(on)}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Keys, rows_per_band: int = 2048
) -> DataFrame:
    """Run a many-to-many inner join of distinct rows, salting both sides to distribute the output evenly.

    A key with 100,000 rows on each side is too small for Spark to detect as skewed, yet produces ten billion rows.
    Each side of a key is therefore hashed into bands of about ``rows_per_band`` rows, and each pair of bands (a tile)
    is joined separately.
    """
    keys = to_key_list(on)
    left_bands, right_bands = (
        df.groupBy(*keys).agg(F.ceil(F.count("*") / rows_per_band).alias(name))
        for df, name in ((left, "_left_bands"), (right, "_right_bands"))
    )
    skewed_keys = left_bands.join(right_bands, keys).filter(
        F.col("_left_bands") * F.col("_right_bands") > 1
    )
    salted_keys = [*keys, "_left_band", "_right_band"]

    def add_salt(df: DataFrame, band_col: str, other_band_col: str) -> DataFrame:
        salted_df = lookup(df, skewed_keys, keys, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), _band_count(band_col)).alias(band_col),
            F.explode(F.sequence(F.lit(0), _band_count(other_band_col) - 1)).alias(
                other_band_col
            ),
        )
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *salted_keys
        )

    joined_df = add_salt(left, "_left_band", "_right_band").join(
        add_salt(right, "_right_band", "_left_band").hint("merge"), salted_keys
    )
    return joined_df.drop("_left_band", "_right_band")


def _band_count(band_col: str) -> Column:
    return F.coalesce(F.col(f"{band_col}s"), F.lit(1))
