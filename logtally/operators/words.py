"""Word and token counts over lines of text, whole corpora or windows of a stream."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from logtally.functions.encoding import space_tokens, whitespace_tokens
from logtally.functions.text import DEFAULT_STOP_WORDS, is_counted_word, normalise_piece, text_pieces
from logtally.functions.timekeys import MICROS_PER_SECOND, batch_end


def words(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = (),
          stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """One row per normalised word of each line: ``keep`` columns and ``word``.

    Lines split on runs of ASCII white space; each piece loses at most one leading and
    trailing comma, then full stop, and is lower-cased; empty words and stop words go."""
    pieces = lines.select(*keep, F.explode(text_pieces(F.col(text_col))).alias("_piece"))
    w = pieces.select(*keep, normalise_piece(F.col("_piece")).alias("word"))
    return w.where(is_counted_word(F.col("word"), tuple(stop_words)))


def tokens(lines: DataFrame, text_col: str = "value", keep: Sequence[str] = (),
           split_on: str = "whitespace") -> DataFrame:
    """One row per raw token: ``keep`` columns and ``token``. Nothing is normalised.

    ``split_on="whitespace"`` splits on runs of ASCII white space, ``"space"`` at every
    single space; trailing empty tokens are dropped, so an empty line gives one empty
    token and a line of separators none."""
    if split_on == "whitespace":
        arr = whitespace_tokens(F.col(text_col))
    elif split_on == "space":
        arr = space_tokens(F.col(text_col))
    else:
        raise ValueError(f"split_on must be 'whitespace' or 'space', not {split_on!r}")
    return lines.select(*keep, F.explode(arr).alias("token"))


def counts(rows: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Occurrences per key; map-side partial counts collapse hot keys before the shuffle."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def word_counts(lines: DataFrame, text_col: str = "value",
                stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """``word, count`` over all lines."""
    return counts(words(lines, text_col, stop_words=stop_words), ["word"])


def corpus_totals(lines: DataFrame, text_col: str = "value",
                  stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """One row: lines, lines without words, distinct words and total words.

    Lines are read and words shuffled once: every line adds a NULL to its words, and one
    without words an empty word, and all are counted together. A NULL line has no words."""
    stops = tuple(stop_words)
    found = F.coalesce(F.filter(F.transform(text_pieces(F.col(text_col)), normalise_piece),
                                lambda w: is_counted_word(w, stops)), F.array().cast("array<string>"))
    line, no_words = F.lit(None).cast("string"), F.lit("")
    marked = lines.select(found.alias("words")).select(F.explode(F.concat(
        "words", F.when(F.size("words") == 0, F.array(line, no_words)).otherwise(F.array(line)))).alias("word"))
    n, is_word = F.col("count"), F.col("word") != ""

    def total(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")
    return counts(marked, ["word"]).agg(total(F.col("word").isNull()).alias("lines"), total(F.col("word") == "").alias("empty_lines"),
                                        F.count_if(is_word).alias("distinct_words"), total(is_word).alias("total_words"))


@dataclass(frozen=True)
class Slices:
    """Stretches of ``seconds`` of arrival time, aligned to the epoch; the column ``end`` holds the
    end of a row's slice. ``per_window`` slices make a window, which slides by one slice."""
    end: str
    seconds: int
    per_window: int = 1

    @classmethod
    def of_window(cls, window_seconds: int, slide_seconds: int) -> Slices:
        if window_seconds % slide_seconds:
            raise ValueError("the slide must divide the window")
        return cls("slice_end", slide_seconds, window_seconds // slide_seconds)

    @property
    def window_end(self) -> str:
        """The column that holds the end of a window."""
        return self.end if self.per_window == 1 else "window_end"


def in_windows(slices: DataFrame, how: Slices, departed: bool = False) -> DataFrame:
    """Each row of ``slices`` once per window that holds its slice, with the window's end in place
    of the slice's. With ``departed``, also once in the next window, with ``left`` true."""
    if how.per_window == 1:
        return slices
    end = F.unix_micros(how.end)
    ends = F.array(*[F.struct(F.timestamp_micros(end + i * how.seconds * MICROS_PER_SECOND).alias(how.window_end),
                              F.lit(i == how.per_window).alias("left")) for i in range(how.per_window + departed)])
    rest = [c for c in slices.columns if c != how.end]
    spread = slices.select(*rest, F.inline(ends)).select(how.window_end, *rest, "left")
    return spread if departed else spread.drop("left")


def _sliding_sums(dealt: DataFrame, keys: Sequence[str], how: Slices, name: str, departed: bool) -> DataFrame:
    """Counts per window and key as a running sum in time order: a slice's count is added in the first
    window that holds the slice and taken off in the first that no longer does.

    A task sorts its slices and lets them pass; grouping would hold every window of every key at once."""
    step, end = how.seconds * MICROS_PER_SECOND, F.unix_micros(how.end)
    changes = dealt.select(*keys, F.inline(F.array(
        F.struct(end.alias("at"), F.col(name).alias("change")),
        F.struct((end + how.per_window * step).alias("at"), (-F.col(name)).alias("change")))))
    order = Window.partitionBy(*keys).orderBy("at")
    sums = (changes.select(*keys, "at", F.sum("change").over(order).alias(name), F.lead("at").over(order).alias("next"))
            .where("next is null or next > at"))
    if not departed:
        sums = sums.where(F.col(name) > 0)
    # A count stands until the next change; 0 is shown once.
    last = F.when(F.col(name) > 0, F.col("next") - step).otherwise(F.col("at"))
    return (sums.select(*keys, name, F.explode(F.sequence("at", last, F.lit(step))).alias("at"))
            .select(F.timestamp_micros("at").alias(how.window_end), *keys, name))


def window_counts(slices: DataFrame, keys: Sequence[str], how: Slices, name: str = "count",
                  departed: bool = False) -> DataFrame:
    """Merge counts per slice and key into counts per window and key.

    Rows are dealt by key once and merged where they lie, so each crosses the network once and
    not once per window. With ``departed``, a key that has just left the window has a row with 0."""
    dealt = slices.repartition(*keys) if keys else slices
    if keys and how.per_window > 1:
        return _sliding_sums(dealt, keys, how, name, departed)
    value = F.when(F.col("left"), F.lit(0)).otherwise(F.col(name)) if departed and how.per_window > 1 else F.col(name)
    return (in_windows(dealt, how, departed).groupBy(how.window_end, *keys)
            .agg(F.sum(value).cast("bigint").alias(name)))


def rising(slices: DataFrame, key: str, how: Slices, top: int) -> DataFrame:
    """Per window, the ``top`` keys whose count rose most against the window that ends where it begins.

    ``slices`` has counts per slice and key in ``total_count``. Returns window_end, rank, the key,
    count and previous; only keys that rose, equal rises in order of the key."""
    both = Slices(how.end, how.seconds, 2 * how.per_window)
    step = how.seconds * MICROS_PER_SECOND
    dealt = slices.select(key, "total_count", how.end, F.unix_micros(how.end).alias("at")).repartition(key)
    inside = F.unix_micros("window_end") - F.col("at") < how.per_window * step
    n = F.col("total_count")
    counts = (in_windows(dealt, both).groupBy("window_end", key)
              .agg(F.sum(F.when(inside, n).otherwise(0)).alias("count"), F.sum(F.when(inside, 0).otherwise(n)).alias("previous"))
              .where("count > previous"))
    rank = F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc(F.col("count") - F.col("previous")), key))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select("window_end", "rank", key, "count", "previous")


def windowed_counts(rows: DataFrame, time_col: str, keys: Sequence[str],
                    window_seconds: int, slide_seconds: int, name: str = "count") -> DataFrame:
    """Occurrences per key in windows of ``window_seconds`` sliding every ``slide_seconds``,
    aligned to the epoch: the window ending at E holds [E − window, E)."""
    how = Slices.of_window(window_seconds, slide_seconds)
    per_slice = counts(rows.select(batch_end(F.col(time_col), slide_seconds).alias(how.end), *keys), [how.end, *keys], name)
    return window_counts(per_slice, keys, how, name)


def keep_departed(window_counts: DataFrame, keys: Sequence[str], slide_seconds: int,
                  name: str = "count") -> DataFrame:
    """Add zero rows for keys that have left the window.

    Each key gets one row per window end from its first window through the last window
    end of the whole result, with ``name`` 0 where it had no occurrences; the output is
    keys × windows. The last end is a scalar subquery, not a value fetched to the driver.
    """
    last_end = window_counts.select(F.max("window_end")).scalar()
    first = window_counts.groupBy(*keys).agg(F.min("window_end").alias("_first"))
    grid = first.select(*keys, F.explode(F.sequence(
        F.col("_first"), last_end, F.expr(f"INTERVAL {int(slide_seconds)} SECONDS"))).alias("window_end"))
    return (grid.join(window_counts, [*keys, "window_end"], "left")
            .select("window_end", *keys, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))
