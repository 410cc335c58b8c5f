"""Train a hierarchical Pitman-Yor bigram model on a full corpus.

In the Chinese restaurant process representation, each context word has a restaurant over the words that follow it.
Each table contributes one customer to a shared parent restaurant, whose base distribution is uniform over the
vocabulary plus one unknown word. A Gibbs sweep resamples the parent's seating, samples the context restaurants'
strength and rates and the parent's probabilities, then resamples every context restaurant's seating. Bigrams stay
partitioned by ``Grid`` cell and words by shard; only a few aggregates are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import sum_by_key
from tillhouse.llm.bigrams import Grid, count_bigrams
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.corpus import measure_text_bytes
from tillhouse.llm.parcels import (
    Parcel,
    map_parcels,
    map_shards,
    pack,
    unpack,
    unpack_all,
)
from tillhouse.llm.seating import (
    STRENGTH_GRID,
    sample_rates,
    sample_strength,
    sample_table_counts,
    strength_log_likelihoods,
)
from tillhouse.storage.scratch import materialize, releasing_shuffles

PARENT_STRENGTH = 1.0


@dataclass(frozen=True)
class SweepState:
    """Global sampler state for one Gibbs sweep, shared by all tasks."""

    seed: int
    number: int
    discount: float
    n_types: int
    parent_rate: float
    parent_customers: int = 0
    parent_tables: int = 0
    strength: float = 1.0

    def chance(self, step: int, shard: int = 0) -> np.random.Generator:
        """Return a deterministically seeded RNG so that task retries reproduce the same draws."""
        return np.random.default_rng([self.seed, self.number, step, shard])

    def parent_weights(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the parent's unnormalized predictive word probabilities. Divide by ``parent_total`` to normalize."""
        base_weight = (PARENT_STRENGTH + self.discount * self.parent_tables) / (
            self.n_types + 1
        )
        return customers - self.discount * tables + base_weight

    @property
    def parent_total(self) -> float:
        return PARENT_STRENGTH + self.parent_customers


@dataclass(frozen=True)
class PitmanYorModel:
    """Counts and sampled seating arrangements, materialized as parcels in shared storage.

    For each cell, ``bigrams`` holds the bigram counts and ``tables`` holds the table counts of repeated bigrams, summed
    over ``samples``. For each shard, ``vocabulary`` holds the word IDs and counts, followed by three columns per
    sample: the table count of the word's own restaurant, and the word's customer and table counts in the parent.
    """

    grid: Grid
    bigrams: DataFrame
    tables: DataFrame
    vocabulary: DataFrame
    samples: tuple[SweepState, ...]
    cell_tokens: np.ndarray
    cell_bytes: int

    @property
    def n_tokens(self) -> int:
        return int(self.cell_tokens.sum())


def train_pitman_yor(
    docs: DataFrame,
    text_col: str = "text",
    discount: float = 0.75,
    burn_in: int = 5,
    samples: int = 3,
    seed: int = 0,
    cell_bytes: int = 12 << 20,
    fan_out: int = 1024,
) -> PitmanYorModel:
    """Train on all tokens in ``docs``, running ``burn_in`` Gibbs sweeps and then keeping ``samples`` consecutive samples.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Null text yields
    only that token, and rows are not deduplicated. Empty input produces a model containing only the unknown word.
    ``cell_bytes`` is the text size per grid cell; like ``seed``, it affects the random draws but not their distribution.
    """
    if not 0 < discount < 1 or samples < 1:
        raise ValueError(
            "discount must lie between 0 and 1, and there must be a sample"
        )
    texts = docs.select(text_or_empty(text_col).alias("text"))
    with releasing_shuffles(docs.sparkSession):
        grid = Grid.of(texts, measure_text_bytes(texts, "text"), cell_bytes, fan_out)
        bigrams = materialize(count_bigrams(texts, grid))
        words = materialize(_count_words(bigrams, grid))
        n_types = int(_measure_per_shard(words, grid, len).sum())
        cell_tokens = _measure_per_shard(bigrams, grid, np.sum)

        seating = materialize(_initialize_seating(bigrams, discount))
        sweep, posterior_samples = (
            SweepState(seed, 0, discount, n_types, 0.0, parent_tables=n_types),
            [],
        )
        for iteration in range(burn_in + samples):
            if iteration:
                seating = materialize(_resample_seating(seating, words, grid, sweep))
            sweep = _sample_next_sweep(
                sweep, seating, words, grid, new_strength=iteration <= burn_in
            )
            if iteration >= burn_in:
                posterior_samples.append((sweep, seating))

        sweeps, seatings = zip(*posterior_samples)
        tables = materialize(map_shards(_sum_table_counts, *seatings))
        vocabulary = materialize(_build_vocabulary(words, grid, sweeps, seatings))
    return PitmanYorModel(
        grid, bigrams, tables, vocabulary, sweeps, cell_tokens, cell_bytes
    )


def _count_words(bigrams: DataFrame, grid: Grid) -> DataFrame:
    """Return each shard's word IDs, word counts, and the number of singleton bigrams each word starts and ends.

    A singleton bigram always has exactly one table, so the sweeps can skip it.
    """

    def emit_counts(_: int, payload: bytes) -> Iterator[Parcel]:
        contexts, words, counts = unpack(payload)
        contexts, singleton_starts = sum_by_key(contexts, counts == 1)
        words, counts, singleton_ends = sum_by_key(words, counts, counts == 1)
        yield from grid.routes.deal(
            contexts % grid.cells,
            contexts,
            0 * singleton_starts,
            singleton_starts,
            0 * singleton_starts,
        )
        yield from grid.routes.deal(
            words % grid.cells, words, counts, 0 * singleton_ends, singleton_ends
        )

    def merge_counts(shard: int, payloads: list[bytes]) -> Iterator[Parcel]:
        yield shard, pack(*sum_by_key(*unpack_all(payloads, 4)))

    return map_shards(
        merge_counts, grid.routes.deliver(map_parcels(emit_counts, bigrams))
    )


def _measure_per_shard(parcels: DataFrame, grid: Grid, agg_func) -> np.ndarray:
    """Apply ``agg_func`` to the third column of each shard's parcel and return the results indexed by shard."""
    results = np.zeros(grid.cells, np.int64)
    aggregates = map_parcels(
        lambda shard, payload: [(shard, pack([agg_func(unpack(payload)[2])]))], parcels
    ).toArrow()
    results[aggregates["shard"].to_numpy()] = unpack_all(
        aggregates["payload"].to_pylist(), 1
    )[0]
    return results


def _initialize_seating(bigrams: DataFrame, discount: float) -> DataFrame:
    """Initialize the table counts of each cell's repeated bigrams to roughly their prior expectation."""

    def initialize_cell(cell: int, payload: bytes) -> Iterator[Parcel]:
        columns = unpack(payload)
        contexts, words, counts = (column[columns[2] > 1] for column in columns)
        yield cell, pack(contexts, words, counts, np.round(counts**discount))

    return map_parcels(initialize_cell, bigrams)


def _emit_table_counts(seating: DataFrame, grid: Grid) -> DataFrame:
    """Route (word ID, is-context flag, table count, source cell) records from each cell to the word shards."""

    def emit_counts(cell: int, payload: bytes) -> Iterator[Parcel]:
        contexts, words, _, tables = unpack(payload)
        by_context = sum_by_key(contexts, tables)
        by_word = sum_by_key(words, tables)
        ids, sums = map(np.concatenate, zip(by_context, by_word))
        is_context = np.arange(len(ids)) < len(by_context[0])
        return grid.routes.deal(
            ids % grid.cells, ids, is_context, sums, np.full(len(ids), cell)
        )

    return grid.routes.deliver(map_parcels(emit_counts, seating))


class _WordShard:
    """One shard's word statistics for a given seating, with the parent's table counts resampled conditional on it."""

    def __init__(
        self,
        shard: int,
        words: list[bytes],
        table_counts: list[bytes],
        sweep: SweepState,
    ):
        self.ids, self.counts, self.own_tables, self.customers = unpack_all(words, 4)
        self.asked, self.is_context, tables, self.senders = unpack_all(table_counts, 4)
        self.places = self.ids.searchsorted(self.asked)
        np.add.at(self.own_tables, self.places, tables * self.is_context)
        np.add.at(self.customers, self.places, tables * (1 - self.is_context))
        new_table_weights = np.full(
            len(self.ids), sweep.parent_rate / (sweep.n_types + 1)
        )
        self.parent_tables = sample_table_counts(
            self.customers, new_table_weights, sweep.discount, sweep.chance(1, shard)
        )


def _sample_next_sweep(
    previous: SweepState,
    seating: DataFrame,
    words: DataFrame,
    grid: Grid,
    new_strength: bool,
) -> SweepState:
    """Resample the parent's rate and seating, and the strength if ``new_strength`` is set (until burn-in ends)."""
    rate = float(
        sample_rates(
            previous.parent_tables,
            PARENT_STRENGTH,
            previous.discount,
            previous.chance(0),
        )
    )
    sweep = replace(previous, number=previous.number + 1, parent_rate=rate)

    def aggregate_shard(
        shard: int, words: list[bytes], table_counts: list[bytes]
    ) -> pa.Table:
        stats = _WordShard(shard, words, table_counts, sweep)
        log_likelihoods = strength_log_likelihoods(
            stats.counts, stats.own_tables, sweep.discount
        )
        values = np.array(
            [stats.customers.sum(), stats.parent_tables.sum(), *log_likelihoods]
        )
        return pa.table({"place": np.arange(len(values)), "value": values})

    partial_sums = map_shards(
        aggregate_shard,
        words,
        _emit_table_counts(seating, grid),
        schema="place long, value double",
    )
    sums = dict(partial_sums.groupBy("place").sum("value").collect())
    customers, tables, *log_likelihoods = (
        sums.get(index, 0.0) for index in range(2 + len(STRENGTH_GRID))
    )
    strength = (
        sample_strength(np.array(log_likelihoods), sweep.chance(2))
        if new_strength
        else previous.strength
    )
    return replace(
        sweep,
        parent_customers=int(customers),
        parent_tables=int(tables),
        strength=strength,
    )


def _resample_seating(
    seating: DataFrame, words: DataFrame, grid: Grid, sweep: SweepState
) -> DataFrame:
    """Sample each restaurant's rate and each word's parent probability, then resample the bigram table counts."""

    def sample_word_params(
        shard: int, words: list[bytes], table_counts: list[bytes]
    ) -> Iterator[Parcel]:
        stats = _WordShard(shard, words, table_counts, sweep)
        rng = sweep.chance(3, shard)
        rates = sample_rates(stats.own_tables, sweep.strength, sweep.discount, rng)
        parent_probs = (
            rng.gamma(sweep.parent_weights(stats.customers, stats.parent_tables))
            / sweep.parent_total
        )
        values = np.where(
            stats.is_context, rates[stats.places], parent_probs[stats.places]
        ).astype(np.float32)
        return grid.routes.deal(
            stats.senders, stats.asked, stats.is_context, values.view(np.int32)
        )

    def resample_cell(
        cell: int, seating_payloads: list[bytes], word_params: list[bytes]
    ) -> Iterator[Parcel]:
        contexts, words, counts, _ = unpack_all(seating_payloads, 4)
        ids, is_context, float_bits = unpack_all(word_params, 3)
        new_table_weights = np.ones(len(counts))
        for context_flag, tokens in ((1, contexts), (0, words)):
            sorted_ids, values = sum_by_key(
                ids[is_context == context_flag], float_bits[is_context == context_flag]
            )
            new_table_weights *= values.astype(np.int32).view(np.float32)[
                sorted_ids.searchsorted(tokens)
            ]
        yield cell, pack(
            contexts,
            words,
            counts,
            sample_table_counts(
                counts, new_table_weights, sweep.discount, sweep.chance(4, cell)
            ),
        )

    return map_shards(
        resample_cell,
        seating,
        grid.routes.deliver(
            map_shards(sample_word_params, words, _emit_table_counts(seating, grid))
        ),
    )


def _sum_table_counts(cell: int, *seatings: list[bytes]) -> Iterator[Parcel]:
    yield cell, pack(sum(unpack_all(payloads, 4)[3] for payloads in seatings))


def _build_vocabulary(
    words: DataFrame,
    grid: Grid,
    sweeps: tuple[SweepState, ...],
    seatings: tuple[DataFrame, ...],
) -> DataFrame:
    def build_shard(
        shard: int, words: list[bytes], *table_counts_by_sweep: list[bytes]
    ) -> Iterator[Parcel]:
        columns = unpack_all(words, 4)[:2]
        for sweep, table_counts in zip(sweeps, table_counts_by_sweep):
            stats = _WordShard(shard, words, table_counts, sweep)
            columns += [stats.own_tables, stats.customers, stats.parent_tables]
        yield shard, pack(*columns)

    return map_shards(
        build_shard, words, *(_emit_table_counts(seating, grid) for seating in seatings)
    )
