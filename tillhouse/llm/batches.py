"""Vectorized tokenization of Arrow text batches that avoids creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded words of a batch. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``.

    ``codes`` holds each word's index in ``vocabulary``. ``data`` holds the texts' UTF-8 bytes with a space after each
    text. ``offsets`` are the byte offsets of the texts in ``data``; ``starts`` and ``ends`` are those of the words.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split on the ASCII ``separators``, which must include a space, and lowercase A-Z. Null texts have no words."""
    non_null_texts = texts.cast(pa.string()).fill_null("")
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(non_null_texts, "", " ")
    )
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    encoded = to_binary_array(
        raw.translate(None, separators).lower(), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = starts.searchsorted(offsets)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        data,
        offsets,
        starts,
        ends,
    )


def portions(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into balanced slices of up to about ``max_bytes``. Texts stay whole, even if they are longer."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 8)
    n_chunks = -(-int(offsets[-1]) // max_bytes)
    split_points = np.unique(
        offsets.searchsorted(np.linspace(0, offsets[-1], n_chunks + 1))
    ).tolist()
    return map(slice, split_points, split_points[1:])


def hash_values(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def scramble_ids(ids: np.ndarray) -> np.ndarray:
    """Hash ids to non-negative integers so they distribute evenly regardless of their pattern."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(1)).view(np.int64)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(
            pa.concat_arrays([texts]).buffers()[2] or b"", np.uint8, offsets[-1]
        ),
        offsets,
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order, followed by each column's sum per key."""
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    return [
        keys[order[starts]],
        *(np.add.reduceat(column[order], starts, dtype=np.int64) for column in columns),
    ]
