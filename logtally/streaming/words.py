"""Streaming word and token counts: per fixed batch, per sliding window, and distinct
words per window."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.encoding import decode_utf8
from logtally.functions.text import DEFAULT_STOP_WORDS
from logtally.functions.timekeys import batch_end
from logtally.operators import words as wd
from logtally.operators.messages import MESSAGE_KEY
from logtally.operators.words import Slices
from logtally.sinks.handlers import BatchHandler
from logtally.streaming.log_reports import dedupe_messages, numbered
from logtally.streaming.runner import Arrivals, Report, start_counting

# Bound on the HyperLogLog sketches of distinct words: 2^14 registers, about 0.8%
# relative standard error.
SKETCH_LG_K = 14


def _count(df: DataFrame, *cols) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("total_count"))


def _per_slice(how: Slices, key: str, name: str, time_col: str) -> Report:
    """Occurrences of ``key`` per slice of arrival time."""
    def compute(rows: DataFrame) -> DataFrame:
        return _count(rows.select(batch_end(F.col(time_col), how.seconds).alias(how.end), key), how.end, key)
    return Report(name, {how.end: "timestamp", key: "string"}, compute, slices=how)


def batch_word_report(batch_seconds: int, time_col: str = "arrival_ts") -> Report:
    """Words per fixed batch of arrival time, not cumulative."""
    return _per_slice(Slices("batch_end", batch_seconds), "word", "batch_words", time_col)


def window_word_report(window_seconds: int, slide_seconds: int, time_col: str = "arrival_ts") -> Report:
    """Words per window of arrival time sliding every ``slide_seconds``, counted once per slide."""
    return _per_slice(Slices.of_window(window_seconds, slide_seconds), "word", "window_words", time_col)


def trending_word_report(window_seconds: int, slide_seconds: int, top: int, time_col: str = "arrival_ts") -> Report:
    """At every slide, the ``top`` words whose count rose most against the window before."""
    report = window_word_report(window_seconds, slide_seconds, time_col)
    how = report.slices
    report.name, report.sort = "trending_words", ("window_end", "rank")
    report.merge, report.reach = lambda slices: wd.rising(slices, "word", how, top), 2 * how.per_window - 1
    return report


def window_distinct_report(window_seconds: int, slide_seconds: int, time_col: str = "arrival_ts") -> Report:
    """Per window: the number of words and a HyperLogLog sketch of the distinct words, made
    once per slide."""
    how = Slices.of_window(window_seconds, slide_seconds)

    def compute(w: DataFrame) -> DataFrame:
        return (w.groupBy(batch_end(F.col(time_col), slide_seconds).alias(how.end))
                .agg(F.count(F.lit(1)).alias("total_count"),
                     F.hll_sketch_agg("word", SKETCH_LG_K).alias("sketch")))
    return Report("window_distinct", {how.end: "timestamp"}, compute, sketch=True, slices=how)


def batch_token_report(batch_seconds: int, time_col: str = "arrival_ts") -> Report:
    """Raw tokens per fixed batch of arrival time."""
    return _per_slice(Slices("batch_end", batch_seconds), "token", "batch_tokens", time_col)


def line_words(stop_words: Iterable[str] = DEFAULT_STOP_WORDS, time_col: str = "arrival_ts"):
    stops = tuple(stop_words)
    return lambda lines: wd.words(lines, "value", keep=[time_col], stop_words=stops)


def start_line_word_counts(lines: DataFrame, report: Report, root: str, checkpoint: str,
                           handler: BatchHandler | None = None,
                           trigger: Mapping[str, object] | None = None,
                           stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
                           spread_to: int | None = None, clock: DataFrame | None = None) -> tuple[StreamingQuery, str]:
    """Count the normalised words of a line stream (``value, arrival_ts``) with ``report``."""
    return start_counting(lines, line_words(stop_words), [report], root, checkpoint, Arrivals("arrival_ts", clock=clock),
                          handler, trigger, expand=lambda rows: rows.where("word is not null"), spread_to=spread_to)


def start_message_word_counts(messages: DataFrame, report: Report, root: str, checkpoint: str,
                              handler: BatchHandler | None = None,
                              trigger: Mapping[str, object] | None = None,
                              stop_words: Iterable[str] = DEFAULT_STOP_WORDS, spread_to: int | None = None,
                              clock: DataFrame | None = None) -> tuple[StreamingQuery, str]:
    """Count the normalised words of topic messages' text, each timed by its arrival.

    Copies of a message count once; a retried message at a new offset counts again."""
    stops, by_offset = tuple(stop_words), numbered(messages)

    def text(batch: DataFrame) -> DataFrame:
        return batch.select(*MESSAGE_KEY, "msg_ts", decode_utf8(F.col("value")).alias("value"))

    def expand(rows: DataFrame) -> DataFrame:
        return wd.words(rows, "value", keep=["msg_ts"], stop_words=stops)
    return start_counting(messages if by_offset else dedupe_messages(messages), text, [report], root, checkpoint,
                          Arrivals("msg_ts", clock=clock, messages=by_offset), handler, trigger, expand=expand,
                          spread_to=spread_to)


def start_token_counts(lines: DataFrame, report: Report, root: str, checkpoint: str,
                       split_on: str, handler: BatchHandler | None = None,
                       trigger: Mapping[str, object] | None = None,
                       time_col: str = "arrival_ts", spread_to: int | None = None,
                       clock: DataFrame | None = None) -> tuple[StreamingQuery, str]:
    """Count raw tokens of a line stream (``value`` text and ``time_col``)."""
    def prepare(batch: DataFrame) -> DataFrame:
        return wd.tokens(batch, "value", keep=[time_col], split_on=split_on)
    return start_counting(lines, prepare, [report], root, checkpoint, Arrivals(time_col, clock=clock), handler, trigger,
                          expand=lambda rows: rows.where("token is not null"), spread_to=spread_to)


def shard_lines(records: DataFrame) -> DataFrame:
    """Records of a sharded stream as text lines: one record per (shard, sequence number),
    data decoded as UTF-8 (a byte-order mark stays a character)."""
    deduped = dedupe_messages(records, ("shard_id", "seq_no"))
    return deduped.select(decode_utf8(F.col("data")).alias("value"), "arrival_ts")
