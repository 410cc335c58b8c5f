"""Helpers for arbitrary column names derived from data."""

from collections.abc import Iterable
from itertools import chain, count


def make_unique_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return ``base_name``, suffixed with ``_2``, ``_3``, etc. on a collision. Case is ignored, as in Spark."""
    lowercase_names = {name.lower() for name in existing_names}
    return next(
        name
        for name in chain([base_name], (f"{base_name}_{n}" for n in count(2)))
        if name.lower() not in lowercase_names
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"
