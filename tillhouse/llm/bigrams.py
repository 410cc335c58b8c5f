"""Token ids and exact bigram counts, grid-partitioned to avoid skew from frequent words.

A bigram's context determines its grid row and its word determines the column, so even the most frequent word is spread
over a whole row and a whole column. Each task pre-aggregates its bigrams before the shuffle.
"""

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    hash_values,
    portions,
    find_runs,
    split_words,
    sum_by_key,
)
from tillhouse.llm.parcels import (
    ShardRouter,
    map_text_batches,
    map_shards,
    pack,
    compute_shard_count,
    unpack,
)

BATCH_BYTES = 6 << 20

_END_TOKEN_ID = 0
_CODEBOOK_WORDS = 250_000
_CODEBOOK_BYTES = 32 << 20


@dataclass(frozen=True)
class Grid:
    """A partitioning of bigrams into ``side`` by ``side`` cells, and of words into the same number of shards.

    Common words use their rank in the ``codebook`` as the token id, so they shuffle in two bytes. Other words use a
    62-bit hash.
    """

    side: int
    fan_out: int
    codebook: Broadcast

    @classmethod
    def of(
        cls, texts_df: DataFrame, total_bytes: int, cell_bytes: int, fan_out: int
    ) -> "Grid":
        """Build a grid sized for ``texts_df``, which contains ``total_bytes`` of text."""
        codebook = texts_df.sparkSession.sparkContext.broadcast(
            _sample_frequent_words(texts_df, total_bytes)
        )
        return cls(
            ceil(sqrt(compute_shard_count(total_bytes, cell_bytes))), fan_out, codebook
        )

    @property
    def cells(self) -> int:
        return self.side**2

    @property
    def routes(self) -> ShardRouter:
        return ShardRouter(self.cells, self.fan_out)

    def cell_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return contexts % self.side * self.side + words % self.side

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct ids, each token's index into them, and the token count per text, end token included.

        The end token of one text also serves as the context for the first token of the next.
        """
        words = split_words(texts)
        ids = (
            pc.index_in(words.vocabulary, self.codebook.value)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        rare_indices = np.flatnonzero(ids == 0)
        ids[rare_indices] = hash_values(
            words.vocabulary.take(rare_indices)
        ) >> np.uint64(2) | np.uint64(1 << 62)
        return (
            np.append(ids, _END_TOKEN_ID),
            np.insert(words.codes, words.bounds[1:], len(ids)),
            words.counts + 1,
        )


def count_bigrams(texts_df: DataFrame, grid: Grid) -> DataFrame:
    """Return one payload of contexts, words and counts per grid cell, sorted by context and word."""

    def emit_partial_counts(batch: pa.RecordBatch):
        ids, codes, _ = grid.tokens(batch["text"])
        order = np.argsort(ids)
        ranks = np.argsort(order)[codes]
        pairs = np.sort(np.roll(ranks, 1) << 32 | ranks)
        starts, counts = find_runs(pairs)
        contexts = ids[order][pairs[starts] >> 32]
        words = ids[order][pairs[starts] & 0xFFFFFFFF]
        return grid.routes.deal(grid.cell_of(contexts, words), contexts, words, counts)

    def merge_partial_counts(cell: int, payloads: list[bytes]):
        merged, pending = _merge_bigram_counts([]), []
        for payload in payloads:
            pending.append(unpack(payload))
            if sum(len(columns[0]) for columns in pending) > max(
                len(merged[0]), 1 << 19
            ):
                merged, pending = _merge_bigram_counts([merged, *pending]), []
        yield cell, pack(*_merge_bigram_counts([merged, *pending]))

    return map_shards(
        merge_partial_counts,
        grid.routes.deliver(
            map_text_batches(emit_partial_counts, texts_df, BATCH_BYTES)
        ),
    )


def _merge_bigram_counts(partial_counts: list[list[np.ndarray]]) -> list[np.ndarray]:
    if not partial_counts:
        return [np.empty(0, np.int64)] * 3
    contexts, words, counts = map(np.concatenate, zip(*partial_counts))
    (context_codes, contexts), (word_codes, words) = pd.factorize(
        contexts, sort=True
    ), pd.factorize(words, sort=True)
    pairs, counts = sum_by_key(context_codes << 32 | word_codes, counts)
    return [contexts[pairs >> 32], words[pairs & 0xFFFFFFFF], counts]


def _sample_frequent_words(texts_df: DataFrame, total_bytes: int) -> pa.Array:
    """Return the most frequent words in a bounded sample. They only shorten token ids and do not affect counts."""

    def count_words(batches):
        for batch in batches:
            for chunk in portions(batch["text"], BATCH_BYTES):
                words = split_words(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "word": words.vocabulary.cast(pa.binary()),
                        "count": np.bincount(words.codes),
                    }
                )

    sample_df = texts_df.where(
        F.pmod(
            F.xxhash64("text"), F.lit(compute_shard_count(total_bytes, _CODEBOOK_BYTES))
        )
        == 0
    )
    counts_df = sample_df.mapInArrow(count_words, "word binary, count long").where(
        F.length("word") <= 32
    )
    ranked_df = (
        counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "word")
    )
    return (
        ranked_df.limit(_CODEBOOK_WORDS)
        .toArrow()["word"]
        .combine_chunks()
        .cast(pa.large_binary())
    )
