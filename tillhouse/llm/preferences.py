"""Format preference pairs for training as a shared prompt and two completions with loss masks.

Uses only built-in Spark expressions. Turns are shuffled once, in blocks of bounded length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import text_or_empty, with_struct_fields
from tillhouse.operators.joins import null_safe_join
from tillhouse.storage.scratch import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``opening``, role, ``after_role``, text, ``closing``, ``separator``. Defaults to ChatML.

    The loss mask covers the text and ``closing`` marker of each ``trained_role`` turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def explode_pairs_to_turns(pairs: DataFrame) -> DataFrame:
    """Explode each ``pair_id``'s ``chosen`` and ``rejected`` (role, text) arrays into ``format_preferences`` input."""
    chosen, rejected = (
        pairs.select(
            "pair_id",
            F.lit(side).alias("side"),
            F.posexplode(side).alias("turn", "said"),
        )
        for side in SIDES
    )
    return chosen.union(rejected).select(
        "pair_id", "side", "turn", "said.role", "said.text"
    )


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 1024
) -> DataFrame:
    """Render each pair's longest common prefix of turns as ``prompt``, and the rest as ``chosen`` and ``rejected``.

    ``turns`` must have ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn`` (zero-based position), ``role`` and
    ``text``; other columns and sides are ignored. ``chosen_mask`` and ``rejected_mask`` list the spans to train on, as
    ``start`` and ``end`` code point offsets into the completion. ``n_prompt_turns`` is the number of turns in the
    prompt. ``usable`` is true if the sides diverge at a turn that has the trained role on both sides, and no text
    contains the template's markers. Identical conversations go entirely into the prompt, and a side that is a prefix
    of the other has an empty completion.

    Each pair produces one row with ``part`` 0. Pairs longer than ``turns_per_row`` are split into additional parts so
    that no conversation has to fit in a single task; concatenate their prompts and completions in ``part`` order.

    Null text is treated as empty, null roles default to the template's ``missing_role``, null positions sort first, and
    null IDs are grouped as one pair. Rows are deduplicated, and distinct turns at the same position are ordered by
    role and text. Text is never truncated, and empty input produces no rows.
    """
    role = F.coalesce("role", F.lit(template.missing_role))
    message = F.struct("turn", role.alias("role"), text_or_empty("text").alias("text"))
    part = F.call_function(
        "div", F.greatest(F.col("turn").cast("long"), F.lit(0)), F.lit(turns_per_row)
    )
    keyed_turns = turns.filter(F.col("side").isin(*SIDES)).select(
        "pair_id", part.alias("part"), "side", message.alias("said")
    )
    blocks = null_safe_join(
        _build_turn_blocks(keyed_turns, template),
        _summarize_multipart_pairs(keyed_turns, template),
        "pair_id",
        "left",
    )
    blocks = blocks.withColumns(
        {name: F.coalesce(f"whole.{name}", name) for name in ("fork", "has_marker")}
    )

    n_prompt_turns = F.when(F.col("part") > F.col("fork.part"), 0).otherwise(
        F.col("common")
    )
    completions = {
        side: F.slice(side, n_prompt_turns + 1, F.size(side)) for side in SIDES
    }
    return blocks.select(
        "pair_id",
        "part",
        n_prompt_turns.cast("long").alias("n_prompt_turns"),
        _render_turns(F.slice("chosen", 1, n_prompt_turns), template).alias("prompt"),
        *(
            _render_turns(completion, template).alias(side)
            for side, completion in completions.items()
        ),
        *(
            _mask(completion, template).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        (F.coalesce("fork.both_answer", F.lit(False)) & ~F.col("has_marker")).alias(
            "usable"
        ),
    )


def _build_turn_blocks(keyed_turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Group turns by pair and part, adding ``common`` (prefix length), ``fork`` (any divergence) and ``has_marker``."""
    sides = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("said")))).alias(
            side
        )
        for side in SIDES
    )
    blocks = keyed_turns.groupBy("pair_id", "part").agg(*sides)
    blocks = with_struct_fields(
        blocks,
        F.struct(
            _common_prefix_length(F.col("chosen"), F.col("rejected")).alias("common")
        ),
    )

    diverges = F.col("common") < F.greatest(*map(F.size, SIDES))
    is_trained_role = [
        F.get(side, "common")["role"].eqNullSafe(template.trained_role)
        for side in SIDES
    ]
    divergence = F.struct(
        "part", (is_trained_role[0] & is_trained_role[1]).alias("both_answer")
    )
    markers = F.array(
        *(
            F.lit(marker)
            for marker in (template.opening, template.closing)
            if marker.strip()
        )
    )
    has_marker = F.exists(
        F.concat(*SIDES)["text"],
        lambda text: F.exists(markers, lambda marker: text.contains(marker)),
    )
    return blocks.withColumns(
        {"fork": F.when(diverges, divergence), "has_marker": has_marker}
    )


def _summarize_multipart_pairs(
    keyed_turns: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Aggregate each multipart pair's earliest ``fork`` and overall ``has_marker`` into the ``whole`` struct.

    Multipart pairs are usually rare. Materializing them gives Spark accurate size statistics, so it can avoid a second
    shuffle of all other turns.
    """
    multipart_ids = materialize(
        keyed_turns.filter(F.col("part") > 0).select("pair_id").distinct()
    )
    blocks = _build_turn_blocks(
        null_safe_join(keyed_turns, multipart_ids, "pair_id", "left_semi"), template
    )
    summary = F.struct(
        F.min("fork").alias("fork"), F.bool_or("has_marker").alias("has_marker")
    )
    return materialize(blocks.groupBy("pair_id").agg(summary.alias("whole")))


def _common_prefix_length(chosen: Column, rejected: Column) -> Column:
    """Return the number of leading turns with the same role and text on both sides."""
    matches = F.zip_with(
        chosen,
        rejected,
        lambda left, right: left["role"].eqNullSafe(right["role"])
        & (left["text"] == right["text"]),
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), turn["role"], F.lit(template.after_role))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    suffix = F.lit(template.closing + template.separator)
    return F.array_join(
        F.transform(
            turns,
            lambda turn: F.concat(_render_header(turn, template), turn["text"], suffix),
        ),
        "",
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.closing)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.separator)).alias("offset"), spans.alias("spans")
        )

    initial_value = F.struct(F.lit(0), F.array()).cast(
        "struct<offset:long,spans:array<struct<start:long,end:long>>>"
    )
    return F.aggregate(turns, initial_value, accumulate_spans)["spans"]
