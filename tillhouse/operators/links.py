"""The item co-occurrence graph of ordinary baskets, partitioned once for iterative message passing.

Links (edges) are stored in blocks of bounded size that are never reshuffled. Each iteration sends an item's state once
to every block that references it, which is far cheaper than joining the states to every item of every basket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.operators.baskets import Baskets
from tillhouse.storage.scratch import materialize, materialize_bucketed

# A routing address (the `seat` column) is a block id followed by this many bits for the item's position in the block.
_POSITION_BITS = 32
# Blocks are hashed into buckets; extra buckets keep collisions rare.
_BUCKETS_PER_BLOCK = 4


class LinkBlock(NamedTuple):
    """The edges of a subset of items, sorted by ``item``. Each of these items also has a self-loop of ``weight`` 0.

    ``item`` and ``partner`` are row indices into ``states``. For each row of ``states``, ``divided`` flags whether the
    item has so many edges that they are split across blocks, in which case the partial results must be summed.
    """

    item: np.ndarray
    partner: np.ndarray
    weight: np.ndarray
    divided: np.ndarray
    states: pa.Table


@dataclass(frozen=True)
class Links:
    """A block-partitioned item graph.

    ``blocks`` has one row for each of the ``block_count`` blocks. ``seats`` is the routing table, which maps each
    ``item`` to its addresses in the blocks that reference it.
    """

    blocks: DataFrame
    seats: DataFrame
    block_count: int

    @classmethod
    def of(cls, baskets: Baskets, pairs_per_block: int = 5_000_000) -> "Links":
        """Build the graph from the ordinary baskets, with about ``pairs_per_block`` item co-occurrences per block."""
        multi_item_baskets = baskets.ordinary.filter(F.size("items") > 1)
        basket_items = multi_item_baskets.select(
            "basket", "items", F.explode("items").alias("item")
        )
        item_loads = materialize(
            basket_items.groupBy("item").agg(F.sum(F.size("items")).alias("load"))
        )
        (total_load,) = item_loads.agg(total("load")).first()
        block_count = max(
            -(-total_load // pairs_per_block),
            item_loads.sparkSession.sparkContext.defaultParallelism,
        )

        # Fewer than 2 * block_count items can exceed this threshold.
        load_threshold = total_load // (2 * block_count) + 1
        hot_items = item_loads.filter(F.col("load") > load_threshold).select(
            "item", F.ceil(F.col("load") / load_threshold).alias("portions")
        )
        salt = F.pmod(F.xxhash64("basket"), F.coalesce("portions", F.lit(1)))
        assignments = basket_items.join(F.broadcast(hot_items), "item", "left").select(
            F.pmod(F.hash("item") + salt, F.lit(block_count)).alias("block"),
            F.isnotnull("portions").alias("divided"),
            "item",
            "items",
        )
        schema = (
            f"block bigint, members {multi_item_baskets.schema['items'].dataType.simpleString()}, "
            "degree array<int>, divided array<boolean>, partner array<int>, weight array<int>"
        )
        bucket_count = block_count * _BUCKETS_PER_BLOCK
        blocks = (
            assignments.repartition(bucket_count, "block")
            .groupBy("block")
            .applyInArrow(_count_links, schema)
        )
        blocks = materialize_bucketed(blocks, "block", bucket_count)

        addresses = blocks.select(
            "block", F.posexplode("members").alias("place", "item")
        )
        addresses = addresses.select(
            "item",
            (F.shiftleft("block", _POSITION_BITS) + F.col("place")).alias("seat"),
        )
        routing_table = (
            addresses.repartition(block_count, "item")
            .groupBy("item")
            .agg(F.collect_list("seat").alias("seats"))
        )
        return cls(
            blocks,
            materialize_bucketed(routing_table, "item", block_count),
            block_count,
        )

    def visit(
        self, states: DataFrame, func: Callable[[LinkBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block. ``states`` must have exactly one row per ``item`` in the graph."""

        def visit_block(links: pa.Table, messages: pa.Table) -> pa.Table:
            degree, divided, partner, weight = (
                links[name][0].values.to_numpy(zero_copy_only=False)
                for name in ("degree", "divided", "partner", "weight")
            )
            block_states = _open(messages).append_column(
                "item", links["members"][0].values
            )
            return func(
                LinkBlock(
                    np.repeat(np.arange(len(degree)), degree),
                    partner,
                    weight,
                    divided,
                    block_states,
                )
            )

        routed_states = self.seats.join(
            states.repartition(self.block_count, "item").hint("shuffle_hash"), "item"
        )
        messages = routed_states.drop("item").mapInArrow(
            _pack_state_messages, "block bigint, parcel binary"
        )
        messages = messages.repartition(self.block_count * _BUCKETS_PER_BLOCK, "block")
        return (
            self.blocks.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(visit_block, schema)
        )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def _count_links(rows: pa.Table) -> pa.Table:
    """Count the co-occurrences of one block, given a row per ``item`` and basket with that basket's ``items``."""
    encoded_items = pc.list_flatten(rows["items"]).combine_chunks().dictionary_encode()
    item_count = len(encoded_items.dictionary)
    positions = (
        pc.index_in(rows["item"], encoded_items.dictionary).to_numpy().astype(np.int64)
    )
    pair_keys = np.repeat(
        positions * item_count, pc.list_value_length(rows["items"]).to_numpy()
    )
    pair_keys += encoded_items.indices.to_numpy()
    pair_keys.sort()
    starts = find_run_starts(pair_keys)
    item, partner = np.divmod(pair_keys[starts], item_count)
    divided = np.zeros(item_count, bool)
    divided[positions] = rows["divided"].to_numpy()
    columns = {
        "members": encoded_items.dictionary,
        "degree": np.bincount(item, minlength=item_count).astype(np.int32),
        "divided": divided,
        "partner": partner.astype(np.int32),
        "weight": np.diff(starts, append=len(pair_keys)).astype(np.int32)
        * (item != partner),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }
    return pa.table({"block": rows["block"][:1]} | list_columns)


def _pack_state_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize states into one compressed message per batch and destination block, with delta-encoded positions."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in filter(len, batches):
        addresses = batch["seats"].flatten().to_numpy()
        order = np.argsort(addresses)
        state_indices = np.repeat(
            np.arange(len(batch)), batch["seats"].value_lengths().to_numpy()
        )[order]
        block_ids, positions = np.divmod(addresses[order], 1 << _POSITION_BITS)
        states = batch.drop_columns("seats")
        starts = find_run_starts(block_ids)
        messages = []
        for start, end in pairwise([*starts, len(addresses)]):
            deltas = pa.array(np.diff(positions[start:end], prepend=0), pa.int32())
            payload = states.take(state_indices[start:end]).append_column(
                "_gap", deltas
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, payload.schema, options=options) as writer:
                writer.write_batch(payload)
            messages.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            {"block": block_ids[starts], "parcel": pa.array(messages, pa.binary())}
        )


def _open(messages: pa.Table) -> pa.Table:
    """Deserialize a block's messages and return the states in the order of its members."""
    payloads = [
        pa.ipc.open_stream(message.as_py()).read_all() for message in messages["parcel"]
    ]
    positions = np.concatenate(
        [np.cumsum(payload["_gap"].to_numpy()) for payload in payloads]
    )
    return pa.concat_tables(payloads).drop_columns("_gap").take(np.argsort(positions))
