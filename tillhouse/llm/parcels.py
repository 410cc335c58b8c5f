"""Shuffle per-token records without the overhead of one Spark row per token.

Shuffling a row costs about 30 bytes and a microsecond, several times the cost of the token itself. Each task therefore
packs all its records for a shard into a parcel: a single (``shard``, ``payload``) row whose payload holds compressed
integer columns. Spark groups the parcels by shard, and tasks unpack them one shard at a time.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import portions, find_runs

Parcel = tuple[int, bytes]

_PARCEL_SCHEMA = "shard long, payload binary"
_HEADER_FORMAT = "<?Bqq"
_NARROW = 3


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns, delta-encoding sorted columns and storing small values in fewer bytes."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in columns:
        values = np.asarray(column, np.int64)
        is_sorted = bool((values[1:] >= values[:-1]).all())
        base = values.min() if len(values) else 0
        deltas = (np.diff(values, prepend=base) if is_sorted else values - base).view(
            np.uint64
        )
        byte_width = (int(deltas.max(initial=0)).bit_length() + 7) // 8
        byte_matrix = deltas.view(np.uint8).reshape(-1, 8)[:, :byte_width]
        planes = list(byte_matrix[:, :_NARROW].T)
        if byte_width > _NARROW:
            is_wide = deltas >= 256**_NARROW
            planes += [
                np.packbits(is_wide),
                *deltas[is_wide].view(np.uint8).reshape(-1, 8)[:, _NARROW:byte_width].T,
            ]
        chunks.append(
            compressor.compress(
                struct.pack(_HEADER_FORMAT, is_sorted, byte_width, len(values), base)
            )
        )
        for plane in planes:
            chunks.append(compressor.compress(plane.tobytes()))
            if (
                len(plane) >= 256
            ):  # Large enough to benefit from its own entropy coding table.
                chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decompress a payload created by ``pack`` into int64 columns."""
    read = zstandard.ZstdDecompressor().stream_reader(payload).read
    columns = []

    def read_byte_planes(n_planes: int, length: int, first_byte: int = 0) -> np.ndarray:
        byte_matrix = np.zeros((length, 8), np.uint8)
        for byte_index in range(first_byte, first_byte + n_planes):
            byte_matrix[:, byte_index] = np.frombuffer(read(length), np.uint8)
        return byte_matrix.view(np.int64).ravel()

    while header := read(struct.calcsize(_HEADER_FORMAT)):
        is_sorted, byte_width, length, base = struct.unpack(_HEADER_FORMAT, header)
        deltas = read_byte_planes(min(byte_width, _NARROW), length)
        if byte_width > _NARROW:
            wide_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(read((length + 7) // 8), np.uint8))
            )
            deltas[wide_indices] |= read_byte_planes(
                byte_width - _NARROW, len(wide_indices), _NARROW
            )
        columns.append((deltas.cumsum() if is_sorted else deltas) + base)
    return columns


def unpack_all(payloads: Sequence[bytes], n_columns: int) -> list[np.ndarray]:
    """Unpack the payloads and concatenate each column. Return ``n_columns`` empty columns if there are no payloads."""
    unpacked = [unpack(payload) for payload in payloads] or [
        [np.empty(0, np.int64)] * n_columns
    ]
    return [np.concatenate(chunks) for chunks in zip(*unpacked)]


@dataclass(frozen=True)
class ShardRouter:
    """Routes records to ``shards`` shards, splitting each task's records into at most ``fan_out`` parcels.

    With more shards than that, direct routing would shrink parcels to single records. Records are instead shuffled in
    multiple hops, each of which resolves one radix digit of the destination shard ID.
    """

    shards: int
    fan_out: int = 1024

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.shards)

    def deal(self, destinations: np.ndarray, *columns: np.ndarray) -> Iterator[Parcel]:
        """Partition records into first-hop parcels by their shard in ``destinations``. Must run inside a Spark task."""
        source_shard = (
            TaskContext.get().partitionId() * self._radix % self._radix**self.hops
        )
        return self._hop(0, source_shard, destinations, *columns)

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Shuffle the output of ``deal`` through every hop except the last, which is left to ``map_shards``."""
        for hop in range(1, self.hops):
            parcels = map_shards(
                lambda shard, payloads, hop=hop: self._hop(
                    hop, shard, *unpack_all(payloads, 0)
                ),
                parcels,
            )
        return parcels

    @property
    def _radix(self) -> int:
        root = int(self.shards ** (1 / self.hops))
        return root if root**self.hops >= self.shards else root + 1

    def _hop(
        self, hop: int, shard: int, destinations: np.ndarray, *columns: np.ndarray
    ) -> Iterator[Parcel]:
        radix = self._radix
        stride = radix**hop
        payload_cols = columns if hop + 1 == self.hops else (destinations, *columns)
        digits = (destinations // stride % radix).astype(np.min_scalar_type(radix))
        order = np.argsort(digits, kind="stable")
        for start, length in zip(*find_runs(digits[order])):
            indices = order[start : start + length]
            yield shard + (
                int(digits[indices[0]]) - shard // stride % radix
            ) * stride, pack(*(col[indices] for col in payload_cols))


def compute_shard_count(size: int, size_per_shard: int) -> int:
    return max(1, ceil(size / size_per_shard))


def map_text_batches(
    func: Callable[[pa.RecordBatch], Iterable[Parcel]], df: DataFrame, max_bytes: int
) -> DataFrame:
    """Apply ``func`` to batches holding about ``max_bytes`` of the ``text`` column and return the resulting parcels."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in portions(batch["text"], max_bytes):
                yield from _table(func(batch[row_slice])).to_batches()

    return df.mapInArrow(process_partition, _PARCEL_SCHEMA)


def map_parcels(
    func: Callable[[int, bytes], Iterable[Parcel]], parcels: DataFrame
) -> DataFrame:
    """Flat-map ``func(shard, payload)`` over the parcels without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, payload in zip(batch["shard"], batch["payload"]):
                yield from _table(func(shard.as_py(), payload.as_py())).to_batches()

    return parcels.mapInArrow(process_partition, _PARCEL_SCHEMA)


def map_shards(
    func: Callable, parcels: DataFrame, *others: DataFrame, schema: str | None = None
) -> DataFrame:
    """Call ``func(shard, payloads, *other_payloads)`` for each shard present in any input.

    ``func`` returns parcels, or an Arrow table if ``schema`` is given. Payload order is not guaranteed. The first
    input is shuffled separately so that two stages of the same query can reuse that exchange.
    """

    def apply_func(key: tuple, *inputs: list[bytes]) -> pa.Table:
        result = func(key[0].as_py(), *inputs)
        return result if schema else _table(result)

    def map_group(key: tuple, group: pa.Table) -> pa.Table:
        return apply_func(key, group["payload"].to_pylist())

    def map_cogroup(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        payloads_by_source = [[] for _ in range(n_others)]
        for source, payload in zip(
            right["source"].to_pylist(), right["payload"].to_pylist()
        ):
            payloads_by_source[source].append(payload)
        return apply_func(key, left["payload"].to_pylist(), *payloads_by_source)

    n_others = len(others)
    if not others:
        return parcels.groupBy("shard").applyInArrow(
            map_group, schema or _PARCEL_SCHEMA
        )
    tagged = reduce(
        DataFrame.union,
        (df.withColumn("source", F.lit(source)) for source, df in enumerate(others)),
    )
    return (
        parcels.groupBy("shard")
        .cogroup(tagged.groupBy("shard"))
        .applyInArrow(map_cogroup, schema or _PARCEL_SCHEMA)
    )


def _table(parcels: Iterable[Parcel]) -> pa.Table:
    shards, payloads = list(zip(*parcels)) or ((), ())
    return pa.table(
        {
            "shard": pa.array(shards, pa.int64()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
