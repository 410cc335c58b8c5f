"""Check that tokenizing deduplicated chunks yields the same ids as running SentencePiece on whole texts."""

import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_rows
from tillhouse.llm import queries
from tillhouse.llm.sentence_pieces import SentencePieceTokenizer


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.default_tokenizer(spark)


@pytest.mark.parametrize("layout", [{}, {"block_bytes": 2000, "max_shards": 3}])
def test_edge_cases_match_sentencepiece_for_any_block_layout(
    documents, library, tokenizer, layout
):
    rng = random.Random(4)
    pieces = [
        " ",
        " ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "a",
        "é",
        "😀",
        "語",
        "12",
        "</s>",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(pieces, k=rng.randrange(15)))) for n in range(400)
    ]
    encoded = tokenizer.encode(documents(rows, "id", "block", "token_ids"), **layout)
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded.select("*", tokenizer.decode("token_ids")),
        [(*row, library.decode(row[1])) for row in expected],
    )


def test_query_digests_match_sentencepiece(spark, medium_dir, stored, library):
    def make_expected_row(doc_id, text):
        ids = library.encode(text, add_bos=True, add_eos=True)
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    expected = [
        make_expected_row(*row) for row in stored("documents", "doc_id", "text")
    ]
    assert_same_rows(queries.sentencepiece_round_trip(spark, medium_dir), expected)


def test_only_chunks_and_their_ids_are_shuffled(documents, tokenizer):
    plan = (
        tokenizer.encode(documents([(1, "a b")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 2


def test_handles_disabled_bos_eos_and_empty_input(spark, documents, library, tokenizer):
    assert_same_rows(
        tokenizer.encode(documents([(1, "a b")]), begin=False),
        [(1, library.encode("a b", add_eos=True))],
    )
    assert_same_rows(
        tokenizer.encode(documents([(1, None)]), begin=False, end=False), [(1, [])]
    )
    assert tokenizer.encode(documents([])).isEmpty()
    ids = spark.createDataFrame(
        [(None,), ([],), ([None, *library.encode("a")],)], "ids array<int>"
    )
    assert_same_rows(ids.select(tokenizer.decode("ids")), [(None,), ("",), ("a",)])


def test_rejects_model_with_pieces_crossing_word_boundaries(
    spark, model_file, tmp_path
):
    # Patch the model so that one piece has the word boundary marker in the middle.
    (tmp_path / "crossing.model").write_bytes(
        model_file.read_bytes().replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="starts of words"):
        SentencePieceTokenizer(spark, str(tmp_path / "crossing.model"))
