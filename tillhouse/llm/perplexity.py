"""Score texts with a Pitman-Yor model that is too large to fit on a single machine.

Tokens are shuffled to the model's partitions instead of broadcasting the model. Each bigram is routed to its grid
cell, each cell looks up its words in the vocabulary shards, and the cells' partial sums are aggregated per document.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import find_runs, scramble_ids, sum_by_key
from tillhouse.llm.bigrams import BATCH_BYTES
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.corpus import measure_text_bytes, with_row_keys
from tillhouse.llm.parcels import (
    Parcel,
    ShardRouter,
    map_parcels,
    map_text_batches,
    map_shards,
    unpack,
    unpack_all,
)
from tillhouse.llm.pitman_yor import PitmanYorModel, SweepState

BASE_SMOOTHING = 0.1

# Log probabilities are summed in fixed point so that the result does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32
_SUMS_SCHEMA = "key long, n_tokens long, n_known long, base_score long, score long"


def score_texts(
    docs: DataFrame,
    model: PitmanYorModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ID, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` of each row.

    ``score`` is the log10 probability of the text, including its end-of-text token, with each token's predictive
    probability averaged over the model's samples. ``base_score`` is the equivalent under a unigram model with add-0.1
    smoothing. ``n_known`` counts the tokens seen in training. Null text is scored as an empty string. Rows with
    duplicate or null IDs are scored independently, and other columns are ignored.
    """
    keyed_docs = with_row_keys(
        docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")),
        "id",
    )
    sums = _sums(keyed_docs.select("key", "text"), model)
    score = F.col("score") * _FIXED_POINT_UNIT
    return sums.join(keyed_docs.select("key", "id"), "key").select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        (F.col("base_score") * _FIXED_POINT_UNIT).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _sums(keyed_docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    grid = model.grid
    samples = model.samples
    n_tokens = model.n_tokens
    # Mitigate skew from very frequent bigrams by replicating hot cells and salting by document key.
    expected_bytes = (
        model.cell_tokens / max(n_tokens, 1) * measure_text_bytes(keyed_docs, "text")
    )
    replica_counts = np.maximum(
        np.ceil(expected_bytes / (2 * model.cell_bytes)), 1
    ).astype(np.int64)
    router = ShardRouter(grid.cells * int(replica_counts.max()), grid.fan_out)
    replicas_bc = keyed_docs.sparkSession.sparkContext.broadcast(replica_counts)

    def route_bigrams(batch: pa.RecordBatch) -> Iterator[Parcel]:
        batch = batch.sort_by("key")
        ids, codes, lengths = grid.tokens(batch["text"])
        words = ids[codes]
        doc_keys = np.repeat(batch["key"].to_numpy(), lengths)
        contexts = np.roll(words, 1)
        cells = grid.cell_of(contexts, words)
        return router.deal(
            cells + grid.cells * (scramble_ids(doc_keys) % replicas_bc.value[cells]),
            contexts,
            words,
            doc_keys,
        )

    def replicate_cell(cell: int, payload: bytes) -> list[Parcel]:
        return [
            (cell + grid.cells * replica, payload)
            for replica in range(replicas_bc.value[cell])
        ]

    def request_words(cell: int, tokens: list[bytes]) -> Iterator[Parcel]:
        ids = np.sort(
            pd.unique(
                np.concatenate(
                    [
                        pd.unique(np.concatenate(unpack(payload)[:2]))
                        for payload in tokens
                    ]
                )
            )
        )
        return grid.routes.deal(ids % grid.cells, ids, np.full(len(ids), cell))

    def look_up_words(
        _: int, requests: list[bytes], vocabulary: list[bytes]
    ) -> Iterator[Parcel]:
        (requested_ids, source_cells), columns = unpack_all(requests, 2), unpack_all(
            vocabulary, 2 + 3 * len(samples)
        )
        indices = pd.Index(columns[0]).get_indexer(requested_ids)
        return router.deal(
            source_cells[indices >= 0],
            *(column[indices[indices >= 0]] for column in columns)
        )

    def score_cell(
        _: int, tokens: list[bytes], *model_parts: list[bytes]
    ) -> Iterator[Parcel]:
        if tokens:
            cell_model = _CellModel(*model_parts, samples, n_tokens)
            doc_keys, *sums = sum_by_key(
                *map(
                    np.concatenate,
                    zip(*(cell_model.sums(*unpack(payload)) for payload in tokens)),
                )
            )
            yield from router.deal(
                scramble_ids(doc_keys) % router.shards, doc_keys, *sums
            )

    def merge_sums(_: int, payloads: list[bytes]) -> pa.Table:
        doc_keys, token_counts, unknown_counts, base_scores, scores = sum_by_key(
            *unpack_all(payloads, 5)
        )
        names = ["key", "n_tokens", "n_known", "base_score", "score"]
        return pa.table(
            [
                doc_keys,
                token_counts,
                token_counts - unknown_counts,
                -base_scores,
                -scores,
            ],
            names=names,
        )

    tokens = router.deliver(map_text_batches(route_bigrams, keyed_docs, BATCH_BYTES))
    word_stats = router.deliver(
        map_shards(
            look_up_words,
            grid.routes.deliver(map_shards(request_words, tokens)),
            model.vocabulary,
        )
    )
    bigrams = map_parcels(replicate_cell, model.bigrams)
    tables = map_parcels(replicate_cell, model.tables)
    return map_shards(
        merge_sums,
        router.deliver(map_shards(score_cell, tokens, word_stats, bigrams, tables)),
        schema=_SUMS_SCHEMA,
    )


class _CellModel:
    """The model parameters needed to score one cell. Each array's last entry is the fallback for unseen keys."""

    def __init__(
        self,
        word_stats: list[bytes],
        bigrams: list[bytes],
        tables: list[bytes],
        samples: tuple[SweepState, ...],
        n_tokens: int,
    ):
        ids, *columns = unpack_all(word_stats, 2 + 3 * len(samples))
        counts, *seatings = (np.append(column, 0) for column in columns)
        self._words = pd.Index(ids)
        self._known = counts > 0
        self._base = np.log10(
            (counts + BASE_SMOOTHING)
            / (n_tokens + BASE_SMOOTHING * (samples[0].n_types + 1))
        )

        # All samples share the same strength, so the bigram term of the prediction is linear in its table count.
        strength = samples[0].strength
        discount = samples[0].discount
        self._totals = strength + counts
        self._new_table = np.column_stack(
            [strength + discount * n_tables for n_tables in seatings[::3]]
        ) / len(samples)
        parent_stats = zip(samples, seatings[1::3], seatings[2::3])
        self._parent = np.column_stack(
            [
                sample.parent_weights(*stats) / sample.parent_total
                for sample, *stats in parent_stats
            ]
        )

        contexts, words, customers = unpack_all(bigrams, 3)
        mean_tables = np.ones(len(customers))
        mean_tables[customers > 1] = unpack_all(tables, 1)[0] / len(samples)
        contexts = self._words.get_indexer(contexts)
        words = self._words.get_indexer(words)
        is_needed = (contexts >= 0) & (words >= 0)
        self._bigrams = pd.Index((contexts << 32 | words)[is_needed])
        self._old_table = np.append((customers - discount * mean_tables)[is_needed], 0)

    def sums(
        self, contexts: np.ndarray, words: np.ndarray, doc_keys: np.ndarray
    ) -> list[np.ndarray]:
        """Return the key, token count, unknown count and fixed-point base and model surprisals per run of equal keys."""
        contexts = self._words.get_indexer(contexts)
        words = self._words.get_indexer(words)
        bigram_weights = self._old_table[
            self._bigrams.get_indexer(contexts << 32 | words)
        ]
        backoff_weights = np.einsum(
            "ij,ij->i",
            self._new_table.take(contexts, axis=0),
            self._parent.take(words, axis=0),
        )
        log_probs = self._base[words], np.log10(
            (bigram_weights + backoff_weights) / self._totals[contexts]
        )
        starts, lengths = find_runs(doc_keys)
        terms = [
            ~self._known[words],
            *(
                np.rint(log_prob / -_FIXED_POINT_UNIT).astype(np.int64)
                for log_prob in log_probs
            ),
        ]
        return [
            doc_keys[starts],
            lengths,
            *(np.add.reduceat(term, starts, dtype=np.int64) for term in terms),
        ]
