"""Streaming word and token counts replayed over stored line, message and shard tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtally.operators import words as wd
from logtally.session import job_dir
from logtally.sinks.handlers import BatchHandler, print_batch
from logtally.sources.tables import LOG_MESSAGES, SHARD_RECORDS, TEXT_LINES, read_table, stream_table
from logtally.streaming import words as sw
from logtally.streaming.runner import Report, ReportView, counter_tables, hand_on_rest, run_to_end

REPLAY = {"availableNow": True}
#: Rows printed of each batch or window.
PREVIEW = 10


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, TEXT_LINES).select("value", "arrival_ts")


def _spread(spark: SparkSession) -> int:
    """Tasks to spread a replayed table over: the cluster's cores."""
    return spark.sparkContext.defaultParallelism


def _replay(spark: SparkSession, name: str, report: Report, start: Callable, handler: BatchHandler | None) -> ReportView:
    """Run a stream to its end and hand on every batch or window of ``report``; by default print its first rows."""
    root, handler = job_dir(spark, name), handler or print_batch(PREVIEW)
    query, stream_id = start(report, root + "/tables", root + "/checkpoint", handler=handler, trigger=REPLAY)
    run_to_end(query)
    hand_on_rest(spark, root + "/tables", stream_id, [report], handler)
    return counter_tables(spark, root + "/tables", [report])[report.name]


def _replay_lines(spark: SparkSession, folder: str, name: str, report: Report, handler: BatchHandler | None) -> ReportView:
    return _replay(spark, name, report, partial(sw.start_line_word_counts, _lines(spark, folder), spread_to=_spread(spark)),
                   handler)


def live_word_count(spark: SparkSession, folder: str, batch_seconds: int = 5,
                    handler: BatchHandler | None = None) -> DataFrame:
    """Normalised words per fixed batch of arrival time, each batch counted on its own."""
    t = _replay_lines(spark, folder, "live_word_count", sw.batch_word_report(batch_seconds), handler)
    return t.totals().select("batch_end", "word", F.col("total_count").alias("count"))


def socket_windowed_word_count(spark: SparkSession, folder: str, window_seconds: int = 30,
                               slide_seconds: int = 10, handler: BatchHandler | None = None) -> DataFrame:
    """Words per sliding window of arrival time; a word once reported stays, with count
    0, in every later window through the last window holding any word."""
    t = _replay_lines(spark, folder, "socket_windowed_word_count", sw.window_word_report(window_seconds, slide_seconds),
                      handler)
    return wd.keep_departed(t.totals().withColumnRenamed("total_count", "count"), ["word"], slide_seconds)


def trending_words(spark: SparkSession, folder: str, window_seconds: int = 30, slide_seconds: int = 10, top: int = 10,
                   handler: BatchHandler | None = None) -> DataFrame:
    """At every slide, the words whose use rose most against the window before."""
    return _replay_lines(spark, folder, "trending_words", sw.trending_word_report(window_seconds, slide_seconds, top),
                         handler).totals()


def topic_windowed_word_count(spark: SparkSession, folder: str, window_seconds: int = 30,
                              slide_seconds: int = 10, handler: BatchHandler | None = None) -> DataFrame:
    """Words of topic messages per sliding window of arrival time (counts above 0 only)."""
    messages, cores = stream_table(spark, folder, LOG_MESSAGES), _spread(spark)
    # Only a table read by few tasks is spread: in order of arrival, a window's words lie together and are counted in place.
    few = read_table(spark, folder, LOG_MESSAGES).rdd.getNumPartitions() * 2 <= cores
    t = _replay(spark, "topic_windowed_word_count", sw.window_word_report(window_seconds, slide_seconds, time_col="msg_ts"),
                partial(sw.start_message_word_counts, messages, spread_to=cores if few else None), handler)
    return t.totals().select("window_end", "word", F.col("total_count").alias("count"))


def approx_distinct_words_per_window(spark: SparkSession, folder: str, window_seconds: int = 30,
                                     slide_seconds: int = 10) -> DataFrame:
    """Per sliding window: the exact number of words and an estimate of distinct words."""
    t = _replay_lines(spark, folder, "approx_distinct_words_per_window",
                      sw.window_distinct_report(window_seconds, slide_seconds), None)
    return t.estimates().select("window_end", F.col("total_count").alias("words"), "distinct_est")


def recoverable_token_count(spark: SparkSession, folder: str, batch_seconds: int = 1,
                            handler: BatchHandler | None = None) -> DataFrame:
    """Space-separated raw tokens per one-second batch, as journaled by the stream.

    The journal keeps every batch exactly once across stops and restarts; a fresh start
    (new checkpoint) begins a new, empty journal."""
    t = _replay(spark, "recoverable_token_count", sw.batch_token_report(batch_seconds),
                partial(sw.start_token_counts, _lines(spark, folder), split_on="space", spread_to=_spread(spark)), handler)
    return t.totals().select("batch_end", "token", F.col("total_count").alias("count"))


def shard_token_count(spark: SparkSession, folder: str, batch_seconds: int = 2,
                      handler: BatchHandler | None = None) -> DataFrame:
    """White-space-separated raw tokens per two-second batch over all shards."""
    lines = sw.shard_lines(stream_table(spark, folder, SHARD_RECORDS))
    t = _replay(spark, "shard_token_count", sw.batch_token_report(batch_seconds),
                partial(sw.start_token_counts, lines, split_on="whitespace"), handler)
    return t.totals().select("batch_end", "token", F.col("total_count").alias("count"))
