"""Tokenising and measuring text with built-in expressions (no Python per row).

Tokens follow the JVM ``String.split(" ")`` rule: only
U+0020 splits, leading and inner empty tokens are kept, trailing ones dropped.
Spark's ``split`` keeps trailing empties, so the text is right-trimmed of spaces
first; a non-empty text made only of spaces has no tokens at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column) -> Column:
    """Array of space-separated tokens of ``text`` (null stays null)."""
    trimmed = F.rtrim(text)
    return (F.when((F.length(text) > 0) & (F.length(trimmed) == 0),
                   F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))


def letters_only(word: Column) -> Column:
    """Lower-case ``word`` and delete every character outside ``a``-``z``."""
    return F.regexp_replace(F.lower(word), "[^a-z]", "")


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the basic plane counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def code_points(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.length(text)


def characters(text: Column) -> Column:
    """Array of the code points of ``text``, each as a one-character string (none for ``""``)."""
    return F.when(F.length(text) > 0, F.split(text, "")).otherwise(F.array().cast("array<string>"))


def one_line(text: Column) -> Column:
    """Replace every carriage return and line feed by a space."""
    return F.translate(text, "\r\n", "  ")


# Characters that carry meaning in a Java regular expression.
REGEX_SPECIAL = r"([\\.^$|?*+()\[\]{}])"


# A word boundary for keyword matching: a letter, a digit or an underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"


def whole_word_pattern(term: Column) -> Column:
    """Java regex matching ``term`` case-insensitively as a whole word."""
    literal = F.regexp_replace(term, REGEX_SPECIAL, r"\\$1")
    return F.concat(F.lit(f"(?iu)(?<!{WORD_CHAR})"), literal, F.lit(f"(?!{WORD_CHAR})"))


def folded(text: Column) -> Column:
    """``text`` with letters that differ only in case made equal, as ``(?iu)`` compares them."""
    return F.translate(F.lower(F.upper(text)), "\u0307", "")


def word_runs(text: Column) -> Column:
    """Folded runs of letters, digits and underscores."""
    return F.regexp_extract_all(folded(text), F.lit(f"({WORD_CHAR}+)"), 1)


def search_keys(text: Column) -> Column:
    """Folded word runs of ``text`` and then its other visible characters, one by one.

    A text that mentions a term as a whole word has all of the term's keys among its own.
    """
    signs = F.split(F.regexp_replace(text, r"[\p{L}\p{N}_\s]+", ""), "")
    return F.array_remove(F.concat(word_runs(text), signs), "")


def term_keys(term: Column) -> Column:
    """The word runs of a term, or its first sign if it has none; empty without visible characters."""
    return F.when(F.size(word_runs(term)) > 0, word_runs(term)).otherwise(F.slice(search_keys(term), 1, 1))
