"""Synthetic test data: prose built from pseudo-words, junk text and edge-case rows."""

import random
import re
import string

_SYLLABLES = "ka lo mi ren tu sa vel no pri da".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in ["", *_SYLLABLES] for c in ["", *_SYLLABLES]
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(_VOCABULARY) + rng.choice(["", "", "", "", ",", ".", ".\n"])
        for _ in range(n_words)
    )


def junk(seed: int, n_words: int) -> str:
    return " ".join(
        f"{word}{'#$%&'[len(word) % 4] * 3}" for word in prose(seed, n_words).split()
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, unusual characters, a very long text and word, and duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "ÉCOLE École no break \x00 \x1c 😀 İ ▁marked▁ <s>  two  spaces "),
        (6, prose(6, 60_000)),
        (7, "x" * 100_000),
        (8, prose(8, 40)),
        (8, prose(8, 40)),
        (9, prose(9, 40)),
        (9, prose(10, 50)),
        (None, prose(9, 40)),
        (None, None),
        (-(2**63), "a a a a a a\nb\n \nb\n \nb"),
        (2**63 - 1, "one"),
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
