"""Byte decoding and Java-style line and token splitting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ASCII white space as Java regular expressions define \s: space, tab, line feed,
# vertical tab, form feed and carriage return. No-break and other Unicode spaces do not split.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"


def decode_utf8(value: Column) -> Column:
    """Decode UTF-8 bytes, each maximal ill-formed sequence becoming one U+FFFD.

    A byte-order mark is kept as a character; NULL stays NULL.
    """
    return F.make_valid_utf8(value.cast("string"))


def split_dropping_trailing(text: Column, separator: str, trailing: str) -> Column:
    """Split ``text`` on the regular expression ``separator`` as Java's ``String.split`` does.

    Trailing empty pieces are dropped, so an empty text gives one empty piece and a text
    made only of separators gives none; leading and inner empty pieces stay. ``trailing``
    is a pattern for one separator character run, anchored at the end before splitting.
    """
    stripped = F.regexp_replace(text, f"(?:{trailing})+\\z", "")
    empty = F.array().cast("array<string>")
    return (F.when(text == "", F.array(F.lit("")))
             .when(stripped == "", empty)
             .otherwise(F.split(stripped, separator, -1)))


def split_lines(text: Column) -> Column:
    """Split at each line feed; a carriage return before it stays in its line."""
    return split_dropping_trailing(text, "\n", "\n")


def whitespace_tokens(text: Column) -> Column:
    """Raw tokens split on runs of ASCII white space, with Java's trailing-empty rule."""
    return split_dropping_trailing(text, ASCII_WHITESPACE + "+", ASCII_WHITESPACE)


def space_tokens(text: Column) -> Column:
    """Raw tokens split at every single space (U+0020), with Java's trailing-empty rule."""
    return split_dropping_trailing(text, " ", " ")
