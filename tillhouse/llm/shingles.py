"""Find the word shingles that each document shares with other documents, using exact corpus-wide counts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    hash_values,
    to_list_array,
    lengths_to_offsets,
    segment_positions,
    portions,
    scramble_ids,
    split_words,
)
from tillhouse.llm.corpus import measure_text_bytes
from tillhouse.llm.parcels import (
    ShardRouter,
    map_text_batches,
    map_shards,
    compute_shard_count,
    unpack_all,
)

_BATCH_BYTES = 4 << 20
_MAX_HOT_SHINGLES = 1_000_000
_SHINGLE_SETS_SCHEMA = (
    "key long, size long, shared array<long>, prefix_length long, anchors array<long>"
)


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Partitioning and skew settings for a similarity join. None of them affects the result.

    ``shard_bytes`` is the amount of text whose shingles one task counts at a time. One in ``probe_every`` documents is
    sampled up front, and a shingle found in at least ``hot_probes`` of them is a hot key, salted across all shards.
    A shingle is frequent if it occurs in more than ``crowd`` documents. ``chunk_shingles`` limits each half of the
    data indexed by one R-tree.
    """

    shard_bytes: int = 6 << 20
    fan_out: int = 1024
    probe_every: int = 64
    hot_probes: int = 16
    crowd: int = 32
    chunk_shingles: int = 500_000


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the 64-bit hashes of each text's distinct shingles, and the shingle count per text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    word_counts = words.counts
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[
        np.repeat(padded_offsets[:-1], word_counts) + segment_positions(word_counts)
    ] = hash_values(words.vocabulary)[words.codes]
    rolling = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling = (rolling ^ (rolling >> np.uint64(29))) * np.uint64(
            0xBF58476D1CE4E5B9
        ) + padded[shift:][: len(rolling)]

    window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = rolling[
        np.repeat(padded_offsets[:-1], window_counts) + segment_positions(window_counts)
    ].view(np.int64)
    offsets = lengths_to_offsets(window_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])


def find_shared_shingles(
    df: DataFrame, width: int, min_percent: int, config: SimilarityJoinConfig
) -> DataFrame:
    """Return the shingle set ``size`` and candidate search columns for each ``key`` whose ``text`` contains words.

    ``shared`` lists the shingles that also occur in other documents, in a global rarest-first order. It is empty if
    too few are shared for any pair to reach ``min_percent``. Otherwise, every matching document has one of the first
    ``prefix_length`` shingles in its own prefix. If the prefix contains a frequent shingle, ``anchors`` holds the
    minimum and maximum hashes of the document's frequent shingles.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    router = ShardRouter(
        compute_shard_count(measure_text_bytes(df, "text"), config.shard_bytes),
        config.fan_out,
    )
    hot_shingles = df.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(df, width, config)
    )

    def emit_shingles(batch: pa.RecordBatch):
        batch = batch.sort_by("key")
        hashes, sizes = hash_shingles(batch["text"], width)
        doc_keys = np.repeat(batch["key"].to_numpy(), sizes)
        # Store each document's set size on its first entry only.
        sparse_sizes = np.zeros(len(hashes), np.int64)
        sparse_sizes[lengths_to_offsets(sizes)[:-1][sizes > 0]] = sizes[sizes > 0]
        shard_ids = ((hashes >> 32) + (1 << 31)) * router.shards >> 32
        is_hot = pd.Index(hot_shingles.value[0]).get_indexer(hashes) >= 0
        shard_ids[is_hot] = scramble_ids(doc_keys[is_hot]) % router.shards
        return router.deal(shard_ids, hashes, doc_keys, sparse_sizes)

    def count_shingles(_: int, payloads: list[bytes]):
        hashes, doc_keys, sizes = unpack_all(payloads, 3)
        codes, unique_hashes = pd.factorize(hashes)
        doc_freqs = np.bincount(codes)
        hot_indices = pd.Index(hot_shingles.value[0]).get_indexer(unique_hashes)
        doc_freqs[hot_indices >= 0] = hot_shingles.value[1][
            hot_indices[hot_indices >= 0]
        ]
        doc_freqs = doc_freqs[codes]
        selected = np.flatnonzero((doc_freqs > 1) | (sizes > 0))
        selected = selected[np.argsort(doc_keys[selected], kind="stable")]
        shard_ids = scramble_ids(doc_keys[selected]) % router.shards
        return router.deal(
            shard_ids,
            hashes[selected],
            doc_keys[selected],
            sizes[selected],
            doc_freqs[selected],
        )

    def build_shingle_sets(_: int, payloads: list[bytes]) -> pa.Table:
        return _sets(*unpack_all(payloads, 4), min_percent, config.crowd)

    counts_df = map_shards(
        count_shingles,
        router.deliver(
            map_text_batches(emit_shingles, df.select("key", "text"), _BATCH_BYTES)
        ),
    )
    return map_shards(
        build_shingle_sets, router.deliver(counts_df), schema=_SHINGLE_SETS_SCHEMA
    )


def _find_hot_shingles(
    df: DataFrame, width: int, config: SimilarityJoinConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles that would cause shard skew, with document frequencies estimated from a sample.

    These shingles are known to be shared, and prefix filtering works with any global order, so estimating their
    frequencies cannot miss a matching pair.
    """

    def hash_batches(batches):
        for batch in batches:
            for chunk in portions(batch["text"], _BATCH_BYTES):
                yield pa.record_batch(
                    {"shingle": hash_shingles(batch["text"][chunk], width)[0]}
                )

    sample_df = df.where(
        F.pmod(F.xxhash64("key"), F.lit(config.probe_every)) == 0
    ).select("text")
    counts_df = (
        sample_df.mapInArrow(hash_batches, "shingle long").groupBy("shingle").count()
    )
    hot_df = counts_df.where(F.col("count") >= max(2, config.hot_probes)).orderBy(
        F.desc("count"), "shingle"
    )
    hot_table = hot_df.limit(_MAX_HOT_SHINGLES).toArrow()
    return (
        hot_table["shingle"].to_numpy(),
        hot_table["count"].to_numpy() * config.probe_every,
    )


def _sets(
    hashes: np.ndarray,
    doc_keys: np.ndarray,
    sizes: np.ndarray,
    doc_freqs: np.ndarray,
    min_percent: int,
    freq_threshold: int,
) -> pa.Table:
    first_entries = np.flatnonzero(sizes)
    keys = doc_keys[first_entries]
    sizes = sizes[first_entries]
    doc_indices = pd.Index(keys).get_indexer(doc_keys)
    n_shared = np.bincount(doc_indices[doc_freqs > 1], minlength=len(keys))
    prefix_lengths = np.maximum(n_shared + (-sizes * min_percent) // 100 + 1, 0)
    n_shared[prefix_lengths == 0] = 0

    selected = np.flatnonzero((doc_freqs > 1) & (n_shared[doc_indices] > 0))
    selected = selected[
        np.lexsort((hashes[selected], doc_freqs[selected], doc_indices[selected]))
    ]
    hashes = hashes[selected]
    is_frequent = doc_freqs[selected] > freq_threshold
    offsets = lengths_to_offsets(n_shared)
    anchors = [[] for _ in keys]
    for doc_index in np.flatnonzero(n_shared):
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        if is_frequent[doc_slice][prefix_lengths[doc_index] - 1]:
            frequent_hashes = hashes[doc_slice][is_frequent[doc_slice]]
            anchors[doc_index] = [frequent_hashes.min(), frequent_hashes.max()]
    return pa.table(
        {
            "key": keys,
            "size": sizes,
            "shared": to_list_array(hashes, n_shared),
            "prefix_length": prefix_lengths,
            "anchors": pa.array(anchors, pa.list_(pa.int64())),
        }
    )
