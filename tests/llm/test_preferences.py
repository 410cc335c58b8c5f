"""Test preference pair formatting against a reference ChatML renderer. All conversations are synthetic."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tillhouse.llm.preferences import (
    ChatTemplate,
    format_preferences,
    explode_pairs_to_turns,
)

TURNS_SCHEMA = "pair_id long, side string, turn long, role string, text string"
CONVERSATION_SCHEMA = "array<struct<role: string, text: string>>"


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_loss_spans(parts, side):
    return [
        part[side][span.start : span.end]
        for part in parts
        for span in part[f"{side}_mask"]
    ]


@pytest.mark.parametrize("turns_per_row", [1024, 2])
def test_pairs_match_reference_rendering_for_any_chunk_size(spark, turns_per_row):
    rng = random.Random(2)

    def random_turns(limit):
        roles = ["user", "assistant", "assistant"]
        texts = ["", "yes", "né 😀\nno"]
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(limit))
        ]

    prefixes = [[("user", "hello"), *random_turns(6)] for _ in range(150)]
    pairs = [
        (i, prefix + random_turns(5), prefix + random_turns(5))
        for i, prefix in enumerate(prefixes)
    ]
    df = spark.createDataFrame(
        pairs,
        f"pair_id long, chosen {CONVERSATION_SCHEMA}, rejected {CONVERSATION_SCHEMA}",
    )
    rows = sorted(
        format_preferences(
            explode_pairs_to_turns(df), turns_per_row=turns_per_row
        ).collect()
    )
    for pair_id, chosen, rejected in pairs:
        parts, prompt = [row for row in rows if row.pair_id == pair_id], commonprefix(
            [chosen, rejected]
        )
        suffixes = {
            "chosen": chosen[len(prompt) :],
            "rejected": rejected[len(prompt) :],
        }
        assert "".join(part.prompt for part in parts) == render_chatml(prompt)
        assert sum(part.n_prompt_turns for part in parts) == len(prompt)
        for side, turns in suffixes.items():
            assert "".join(part[side] for part in parts) == render_chatml(turns)
            assert extract_loss_spans(parts, side) == [
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            ]
        assert {part.usable for part in parts} == {
            all(turns and turns[0][0] == "assistant" for turns in suffixes.values())
        }


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    shared_turns = [
        (None, None, None),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
    ]
    rows = [
        (None, side, *turn) for side in ("chosen", "rejected") for turn in shared_turns
    ]
    rows += [
        (None, "chosen", 1, "assistant", "y" * 500_000),
        (None, "rejected", 1, "assistant", None),
    ]
    rows += [
        (None, None, 2, "user", "no side"),
        (7, "neither", 0, "user", "another side"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {name: F.lit("extra") for name in ("prompt", "chosen", "part")}
    )
    (pair,) = format_preferences(turns_df).collect()
    assert pair.prompt == render_chatml([("unknown", ""), ("user", "a"), ("user", "b")])
    assert (
        extract_loss_spans([pair], "chosen"),
        extract_loss_spans([pair], "rejected"),
    ) == (["y" * 500_000 + "<|im_end|>"], ["<|im_end|>"])
    assert pair.usable
    assert format_preferences(turns_df.limit(0)).isEmpty()


def test_applies_custom_template_and_flags_special_tokens_in_text(spark):
    rows = [(1, "chosen", 0, "bot", "a"), (1, "rejected", 0, "bot", "b")]
    rows += [(2, "chosen", 0, "bot", "a</s>"), (2, "rejected", 0, "bot", "b")]
    result = format_preferences(
        spark.createDataFrame(rows, TURNS_SCHEMA),
        ChatTemplate("", ": ", "</s>", "", "bot"),
    )
    first, second = sorted(result.collect())
    assert (
        first.prompt,
        first.chosen,
        extract_loss_spans([first], "chosen"),
        first.usable,
    ) == ("", "bot: a</s>", ["a</s>"], True)
    assert not second.usable
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
