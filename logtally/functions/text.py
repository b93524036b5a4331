"""Word normalisation for word counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

from logtally.functions.encoding import ASCII_WHITESPACE

# Stop words left out of word counts by default.
DEFAULT_STOP_WORDS = ("a", "an", "the")


def _strip_one(col: Column, ch: str) -> Column:
    """Remove at most one leading and then at most one trailing ``ch``."""
    head = F.when(col.startswith(ch), col.substr(F.lit(2), F.length(col))).otherwise(col)
    return F.when(head.endswith(ch), head.substr(F.lit(1), F.length(head) - 1)).otherwise(head)


def normalise_piece(piece: Column) -> Column:
    """One white-space-separated piece to its word.

    Remove at most one leading and one trailing comma, then at most one leading and one
    trailing full stop, then lower-case with the Unicode default mapping. All other
    punctuation stays: ``be.,`` gives ``be``, ``be,.`` gives ``be,``, ``...`` gives ``.``.
    """
    return F.lower(_strip_one(_strip_one(piece, ","), "."))


def text_pieces(text: Column) -> Column:
    """Pieces of a line split on runs of ASCII white space (empty pieces included)."""
    return F.split(text, ASCII_WHITESPACE + "+", -1)


def is_counted_word(word: Column, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> Column:
    """True for non-empty words that are not stop words (stop words compared lower-cased)."""
    stops = [s.lower() for s in stop_words]
    cond = word != ""
    if stops:
        cond = cond & ~word.isin(stops)
    return cond
