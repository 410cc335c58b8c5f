"""Test payload serialization round trips and single- and multi-hop shard routing."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.made_up import ascii_lower, split_on_whitespace
from tillhouse.llm.batches import portions, split_words
from tillhouse.llm.parcels import (
    ShardRouter,
    map_text_batches,
    map_shards,
    pack,
    unpack,
    unpack_all,
)

INT64_LISTS = st.lists(
    st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), max_size=40
)


@settings(database=None, deadline=None)
@given(
    st.lists(
        INT64_LISTS
        | INT64_LISTS.map(sorted)
        | INT64_LISTS.map(lambda values: values * 20),
        max_size=4,
    )
)
def test_pack_unpack_round_trip(columns):
    assert [column.tolist() for column in unpack(pack(*columns))] == columns


@settings(database=None, deadline=None)
@given(
    st.lists(st.none() | st.text("aB é\t\n\x0b\x1c 😀", max_size=12), max_size=8),
    st.integers(1, 60),
)
def test_split_words_is_independent_of_batch_size(texts, max_bytes):
    array, actual = pa.array(texts, pa.string()), []
    for batch_slice in portions(array, max_bytes):
        words = split_words(array[batch_slice])
        decoded = [
            word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
        ]
        actual += [
            decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
    assert actual == [split_on_whitespace(ascii_lower(text)) for text in texts]


@pytest.mark.parametrize("fan_out, hops", [(64, 1), (7, 2), (4, 3)])
def test_routes_every_record_to_its_shard(documents, fan_out, hops):
    router = ShardRouter(41, fan_out)

    def partition_batch(batch):
        return router.deal(batch["doc_id"].to_numpy() % 41, batch["doc_id"].to_numpy())

    def unpack_shard(shard, payloads):
        (ids,) = unpack_all(payloads, 1)
        return pa.table({"shard": np.full(len(ids), shard), "id": ids})

    payloads_df = map_text_batches(
        partition_batch,
        documents([(i, "text") for i in range(500)]).repartition(5),
        600,
    )
    assert router.hops == hops
    result = map_shards(
        unpack_shard, router.deliver(payloads_df), schema="shard long, id long"
    )
    assert_same_rows(result, [(i % 41, i) for i in range(500)])
