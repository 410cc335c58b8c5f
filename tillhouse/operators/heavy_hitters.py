"""Approximate heavy hitters (keys with a large share of the total weight) in a single pass and bounded memory.

Each task builds a weighted Misra-Gries sketch. Merging these sketches preserves the error bound relative to the
total weight (Agarwal et al., "Mergeable Summaries", 2012), so only the sketches are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize


def find_heavy_hitters(
    df: DataFrame, key: str, weight_col: str, share: float, error: float
) -> DataFrame:
    """Find all non-null keys with at least ``share`` of the total positive weight, and none below ``share - error``.

    Returns ``key``, an ``estimate`` that undercounts its weight by at most ``error * total``, and the exact ``total``.
    """
    if not 0 < error < share:
        raise ValueError("the error must lie between 0 and the share")
    weighted = df.filter(F.col(key).isNotNull() & (F.col(weight_col) > 0))
    weighted = weighted.select(
        F.col(key).alias("key"), F.col(weight_col).cast("bigint").alias("weight")
    )
    sketches = materialize(
        weighted.mapInArrow(
            partial(_build_frequency_sketch, counters=math.ceil(1 / error)),
            weighted.schema,
        )
    )
    total_weight = sketches.agg(F.sum("weight")).scalar()
    estimates = (
        sketches.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.sum("weight").alias("estimate"))
    )
    estimates = estimates.select(
        F.col("key").alias(key), "estimate", total_weight.alias("total")
    )
    return estimates.filter(F.col("estimate") >= F.col("total") * (share - error))


def _build_frequency_sketch(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a Misra-Gries sketch of at most ``counters`` keys, plus a null-key row with the total discarded weight."""
    sketch, total_weight = None, 0
    for batch in batches:
        total_weight += pc.sum(batch["weight"], min_count=0).as_py()
        combined = pa.Table.from_batches(
            [batch, *(sketch.to_batches() if sketch is not None else ())]
        )
        sums = combined.group_by("key", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = sums["weight_sum"]
        if len(weights) > counters:
            weights = pc.subtract(weights, weights.sort("descending")[counters])
        sketch = pa.table([sums["key"], weights], schema=batch.schema).filter(
            pc.greater(weights, 0)
        )
    if sketch is not None:
        discarded_weight = total_weight - pc.sum(sketch["weight"], min_count=0).as_py()
        yield from sketch.to_batches()
        yield pa.record_batch(
            {"key": [None], "weight": [discarded_weight]}, schema=sketch.schema
        )
