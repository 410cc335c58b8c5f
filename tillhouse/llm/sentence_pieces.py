"""SentencePiece encoding and decoding. Encoding uses a lookup table of deduplicated chunks.

A chunk is a word with its leading whitespace markers. If no piece crosses a word boundary, a text's token ids are the
concatenation of its chunks' ids, so each distinct chunk in the corpus only needs to be tokenized once:

1. Split the texts into blocks. Dictionary-encode each block as its distinct chunks plus an index for each position.
2. Group the chunks of all blocks by hash, tokenize each one, and send its ids to the blocks that contain it.
3. Join the ids back by position. The blocks are bucketed, so this step shuffles only the ids.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    hash_values,
    to_list_array,
    lengths_to_offsets,
    portions,
    find_runs,
)
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.corpus import measure_text_bytes
from tillhouse.llm.parcels import pack, compute_shard_count, unpack, unpack_all
from tillhouse.storage.scratch import materialize_bucketed

WORD_BOUNDARY_MARKER = "▁"

# Appending this protobuf field to a model disables its normaliser: no character map, no dummy prefix and no
# whitespace removal. Chunks come from texts that are already normalised.
_NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
_BLOCKS_PER_SHARD = 2
# Requests are both stored and shuffled, which justifies a higher compression level.
_REQUEST_COMPRESSION_LEVEL = 6

# Output columns supported by ``encode``, with their Spark SQL types.
_OUTPUT_TYPES = {
    "n_tokens": "long",
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "string",
}


class SentencePieceTokenizer:
    """A SentencePiece model, read from ``model_file`` on the driver and broadcast.

    Raises ``ValueError`` if any piece in the model crosses a word boundary.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        model = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        if WORD_BOUNDARY_MARKER not in pieces or any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError(
                f"the pieces of {model_file} do not keep to the starts of words"
            )
        self._model = spark.sparkContext.broadcast(model)
        self._begin_id = processor.bos_id()
        self._end_id = processor.eos_id()

    def encode(
        self,
        docs: DataFrame,
        identifier: str = "doc_id",
        text: str = "text",
        begin: bool = True,
        end: bool = True,
        outputs: Sequence[str] = ("token_ids",),
        block_bytes: int = 8 << 20,
        max_shards: int = 1024,
    ) -> DataFrame:
        """Return each row's id and ``token_ids``, matching SentencePiece's ``encode`` without sampling.

        Other supported ``outputs`` are ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers, as in
        training shards) and ``decoded``, the text decoded from the token ids.

        Null text is treated as empty, so it yields only the BOS (``begin``) and EOS (``end``) ids, if the model defines
        them. Long texts are not truncated. Rows with duplicate or null ids are encoded independently, other columns
        are ignored, and empty input gives empty output.

        Each block sends requests to at most ``max_shards`` shards. A corpus that needs more (over 16 GB by default) uses
        several lookup tables, each serving a subset of the blocks. This also limits skew from the most frequent chunks.
        """
        texts = docs.select(
            F.col(identifier).alias("id"), text_or_empty(text).alias("text")
        )
        required_shards = compute_shard_count(
            measure_text_bytes(texts, "text"), _BLOCKS_PER_SHARD * block_bytes
        )
        n_shards = min(
            max(required_shards, docs.sparkSession.sparkContext.defaultParallelism),
            max_shards,
        )
        blocks = materialize_bucketed(
            _build_blocks(texts, self._model, n_shards, block_bytes), "block"
        )

        table_id = F.pmod(
            F.xxhash64("block"), F.lit(compute_shard_count(required_shards, max_shards))
        )
        requests = blocks.select("block", table_id.alias("table"), F.inline("requests"))
        responses = _encode_requests(requests, self._model)
        prefix_ids = [self._begin_id] if begin and self._begin_id >= 0 else []
        suffix_ids = [self._end_id] if end and self._end_id >= 0 else []
        assembled = _assemble_outputs(
            blocks.drop("requests"),
            responses,
            self._model,
            prefix_ids,
            suffix_ids,
            outputs,
        )
        return assembled.withColumnRenamed("id", identifier)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode each array of token ids with SentencePiece's ``decode``. Null arrays stay null; null ids are skipped."""
        model = self._model

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model.value)
            return (_decode_token_ids(batch, processor) for batch in batches)

        return decoded(token_ids)


def _build_blocks(
    texts: DataFrame, model: Broadcast, n_shards: int, block_bytes: int
) -> DataFrame:
    """Build one row per block with its row ``ids``, chunk ``layout`` and distinct chunks as per-shard ``requests``."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalize = SentencePieceProcessor(model_proto=model.value).normalize
        blocks = (
            batch[row_slice]
            for batch in batches
            for row_slice in portions(batch["text"], block_bytes)
        )
        for block_id, block in enumerate(
            blocks, start=TaskContext.get().partitionId() << 32
        ):
            normalized = [
                normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
                for text in block["text"].to_pylist()
            ]
            chunks, chunks_per_text = _split_into_chunks(
                pa.array(normalized, pa.string())
            )
            shard_ids = (hash_values(chunks.dictionary) % n_shards).astype(
                np.min_scalar_type(n_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            requests = []
            for start, length in zip(*find_runs(shard_ids[order])):
                data, offsets = to_bytes_and_offsets(
                    chunks.dictionary.take(order[start : start + length])
                )
                requests.append(
                    (
                        shard_ids[order[start]],
                        pack(offsets),
                        zstandard.compress(data, _REQUEST_COMPRESSION_LEVEL),
                    )
                )
            request_type = pa.struct(
                {"shard": pa.int64(), "offsets": pa.binary(), "chunks": pa.binary()}
            )
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "ids": to_list_array(block["id"], [len(block)]),
                    "layout": [
                        _pack_layout(
                            chunks.indices.to_numpy(), chunks_per_text, shard_ids
                        )
                    ],
                    "requests": pa.array([requests], pa.list_(request_type)),
                }
            )

    requests_ddl = "array<struct<shard: long, offsets: binary, chunks: binary>>"
    return texts.mapInArrow(
        split_into_blocks,
        f"block long, ids array<{dict(texts.dtypes)['id']}>, layout binary, requests {requests_ddl}",
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded chunks and the chunk count per text. ``texts`` use a space as the boundary marker."""
    data, offsets = to_bytes_and_offsets(texts)
    is_marker = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.diff(
        boundaries.searchsorted(offsets)
    )


def _pack_layout(
    codes: np.ndarray, chunks_per_text: np.ndarray, shard_ids: np.ndarray
) -> bytes:
    """Serialise a block's layout. Codes are assigned in first-seen order, so a first occurrence needs only one bit."""
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return pack(np.packbits(is_first), codes[~is_first], chunks_per_text, shard_ids)


def _unpack_layout(layout: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bits, repeated_codes, chunks_per_text, shard_ids = unpack(layout)
    is_first = np.unpackbits(bits.astype(np.uint8), count=chunks_per_text.sum()).astype(
        bool
    )
    codes = is_first.cumsum() - 1
    codes[~is_first] = repeated_codes
    return codes, chunks_per_text, shard_ids


def _encode_requests(requests: DataFrame, model: Broadcast) -> DataFrame:
    """Tokenize the chunks in each request and return their token counts and token ids."""

    def encode_shard(shard: pa.Table) -> pa.Table:
        requested_chunks = [
            to_binary_array(zstandard.decompress(chunks), unpack(offsets)[0])
            for offsets, chunks in zip(
                shard["offsets"].to_pylist(), shard["chunks"].to_pylist()
            )
        ]
        chunks = pa.concat_arrays(requested_chunks).dictionary_encode()
        processor = SentencePieceProcessor(model_proto=model.value + _NO_NORMALIZATION)
        distinct_chunks = (
            chunks.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        lookup = pa.array(
            processor.encode(distinct_chunks, num_threads=1), pa.list_(pa.int32())
        )
        request_offsets = lengths_to_offsets(
            [len(request) for request in requested_chunks]
        )
        ids_per_request = (
            lookup.take(chunks.indices[start:end])
            for start, end in zip(request_offsets, request_offsets[1:])
        )
        payloads = [
            pack(pc.list_value_length(ids).to_numpy(), ids.flatten().to_numpy())
            for ids in ids_per_request
        ]
        return shard.select(["block", "shard"]).append_column("payload", [payloads])

    return requests.groupBy("table", "shard").applyInArrow(
        encode_shard, "block long, shard long, payload binary"
    )


def _assemble_outputs(
    blocks: DataFrame,
    responses: DataFrame,
    model: Broadcast,
    prefix_ids: list[int],
    suffix_ids: list[int],
    outputs: Sequence[str],
) -> DataFrame:
    """Compute all ``outputs`` in one step, since each additional step would need its own Python worker."""

    def assemble_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        token_ids = _assemble_token_ids(
            block["layout"][0].as_py(), block_responses, prefix_ids, suffix_ids
        )
        offsets = token_ids.offsets.to_numpy().astype(np.int64)
        columns = {
            "id": block["ids"][0].values,
            "n_tokens": np.diff(offsets),
            "token_ids": token_ids,
            "packed_ids": to_binary_array(
                token_ids.values.to_numpy().view("<u4"), 4 * offsets
            ).cast(pa.binary()),
        }
        if "decoded" in outputs:
            columns["decoded"] = _decode_token_ids(
                token_ids, SentencePieceProcessor(model_proto=model.value)
            )
        return pa.table(columns).select(["id", *outputs])

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    schema = ", ".join(
        [f"id {id_type}", *(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)]
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(assemble_block, schema)
    )


def _assemble_token_ids(
    layout: bytes, responses: pa.Table, prefix_ids: list[int], suffix_ids: list[int]
) -> pa.ListArray:
    """Reassemble the token ids of each text in a block from its layout and the shard responses."""
    codes, chunks_per_text, shard_ids = _unpack_layout(layout)
    lengths, ids = unpack_all(responses.sort_by("shard")["payload"].to_pylist(), 2)
    # The lookup table holds the chunks' ids in request order, followed by one row each for the prefix and suffix ids.
    lookup = to_list_array(
        np.array([*prefix_ids, *suffix_ids], np.int32),
        [len(prefix_ids), len(suffix_ids)],
    )
    lookup = pa.concat_arrays([to_list_array(ids.astype(np.int32), lengths), lookup])
    code_to_row = np.argsort(np.argsort(shard_ids, kind="stable"))
    offsets = lengths_to_offsets(chunks_per_text + 2)
    is_chunk = np.ones(offsets[-1], bool)
    lookup_indices = np.full(offsets[-1], len(lengths))
    is_chunk[offsets[:-1]] = is_chunk[offsets[1:] - 1] = False
    lookup_indices[is_chunk], lookup_indices[offsets[1:] - 1] = (
        code_to_row[codes],
        len(lengths) + 1,
    )
    joined = lookup.take(lookup_indices)
    return pa.ListArray.from_arrays(joined.offsets.take(offsets), joined.values)


def _decode_token_ids(
    token_ids: pa.ListArray, processor: SentencePieceProcessor
) -> pa.Array:
    id_lists = (
        row.values.drop_null().to_numpy().tolist() if row.is_valid else None
        for row in token_ids
    )
    return pa.array(
        [
            None if ids is None else processor.decode(ids) if ids else ""
            for ids in id_lists
        ],
        pa.string(),
    )
