"""Words of a text: runs of characters other than space, tab and line breaks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
GAP = SPACE + "+"


def word_count(text: Column) -> Column:
    """Number of words as a long; null counts as an empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words as an array; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP, -1), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def groups_of(texts: Iterable[bytes | None], size: int = 1_000_000) -> Iterator[list[bytes]]:
    """Texts in groups of about ``size`` bytes, so that long ones are not split into words together.

    A null text is empty.
    """
    group, held = [], 0
    for text in texts:
        group.append(text or b"")
        held += len(group[-1])
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group
