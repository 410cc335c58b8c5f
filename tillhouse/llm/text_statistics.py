"""Text statistics computed with built-in Spark expressions that require no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.columns import WORD_PATTERN, let, matches, total

REPEAT_WINDOW = 5


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts over the entire ``text``, which must not be null. Words are split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (the number of code points in words).
    - ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_digits`` and ``n_exclamations`` (``!?``): character counts.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once, including its first occurrence.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_statistics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches(r"[0-9]"),
            "n_exclamations": count_matches(r"[!?]"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(matches(text, WORD_PATTERN), build_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. The exact comparison runs only for texts with duplicate window hashes."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    hashes = F.transform(starts, lambda start: F.xxhash64(*_word_window(words, start)))

    def count_from_hashes(window_hashes: Column) -> Column:
        windows = F.transform(
            window_hashes,
            lambda window_hash, start: F.struct(
                window_hash.alias("hash"),
                F.concat_ws(" ", *_word_window(words, start)).alias("words"),
                start.alias("start"),
            ),
        )
        repeat_starts = let(F.sort_array(windows), _find_repeat_starts)
        return F.when(
            F.size(F.array_distinct(window_hashes)) < F.size(window_hashes),
            let(repeat_starts, _count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)


def _word_window(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(REPEAT_WINDOW)]


def _find_repeat_starts(ordered: Column) -> Column:
    """Return the ascending start positions of windows that equal an adjacent window in sort order."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return window["words"].isin(
            F.get(ordered, index - 1)["words"], F.get(ordered, index + 1)["words"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, clipping each at the next start to avoid double counting."""
    return total(
        F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
    )
