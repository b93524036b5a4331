"""Streaming access-log reports from a topic of messages.

Each batch's messages are decoded, split into lines and parsed once; the accepted events
are counted per HTTP status, per event minute (late events add to their own minute, and
nothing is dropped for lateness) and per located country and city, and the counts are
added to running-total tables. Per-batch and sliding-window variants of the same counts
are offered as further reports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.timekeys import batch_end, epoch_minute
from logtally.operators import events as ev, geo, reports as rp
from logtally.operators.messages import MESSAGE_KEY, message_lines
from logtally.operators.words import Slices
from logtally.sinks.handlers import BatchHandler
from logtally.streaming.runner import Arrivals, JointReports, Report, start_counting


def dedupe_messages(messages: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """One row per message key, however far apart and in whatever order the copies arrive.

    On a stream the keys seen are kept in the state store for as long as the stream lives, and
    no message is dropped for being late. Where messages are numbered, ``SeenMessages`` does
    the same with far less to remember."""
    return messages.dropDuplicates(list(key))


def message_rows(messages: DataFrame) -> DataFrame:
    """The lines of a stream of messages as events, with the coordinates that tell copies apart.

    A rejected line has no ``ip``; a message without lines has one such row."""
    parsed = ev.parse_lines(message_lines(messages, every_message=True), "line")
    return ev.all_lines(parsed, (*MESSAGE_KEY, "line_index", "msg_ts"), ("ip", "ts", "status_code"))


def numbered(messages: DataFrame) -> bool:
    """Whether the messages of a partition are numbered, as in a topic; records of a sharded stream are not."""
    return dict(messages.dtypes)["msg_offset"] in ("bigint", "int")


def batch_events(batch: DataFrame) -> DataFrame:
    """Accepted events of one batch of messages, with the arrival time of their message."""
    parsed = ev.parse_lines(message_lines(batch), "line")
    return ev.accepted_events(parsed, ("msg_ts",), ("ip", "ts", "status_code"))


def _count(df: DataFrame, *cols) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("total_count"))


def status_report() -> Report:
    return Report("status_totals", {"status_code": "int"}, lambda e: _count(e, "status_code"),
                  ("status_code",))


def minute_report() -> Report:
    return Report("minute_totals", {"epoch_minute": "bigint"},
                  lambda e: _count(e.select(epoch_minute(F.col("ts")).alias("epoch_minute")), "epoch_minute"),
                  ("epoch_minute",))


def location_report(prepared: DataFrame) -> Report:
    """Hits per place, with ranges as ``geo.prepare_ranges`` gives them."""
    return Report("location_totals", {"country": "string", "city": "string"},
                  lambda e: _count(geo.locate(e, None, prepared=prepared), "country", "city"),
                  ("country", "city"))


def per_batch_reports(ranges: DataFrame | None, batch_seconds: int = 5,
                      which: Sequence[str] = ("status", "minute", "location")) -> list[Report]:
    """Counts per fixed batch of arrival time (the batch ending at the first multiple of
    ``batch_seconds`` after ``msg_ts``), one report per kind."""
    be = batch_end(F.col("msg_ts"), batch_seconds).alias("batch_end")
    how, out = Slices("batch_end", batch_seconds), []
    if "status" in which:
        out.append(Report("batch_status", {"batch_end": "timestamp", "status_code": "int"},
                          lambda e: _count(e.select(be, "status_code"), "batch_end", "status_code"), slices=how))
    if "minute" in which:
        out.append(Report("batch_minute", {"batch_end": "timestamp", "epoch_minute": "bigint"},
                          lambda e: _count(e.select(be, epoch_minute(F.col("ts")).alias("epoch_minute")),
                                           "batch_end", "epoch_minute"), slices=how))
    if "location" in which and ranges is not None:
        prepared = geo.prepare_ranges(ranges)
        out.append(Report("batch_location", {"batch_end": "timestamp", "country": "string", "city": "string"},
                          lambda e: _count(geo.locate(e.withColumn("batch_end", be), None, prepared=prepared),
                                           "batch_end", "country", "city"), slices=how))
    return out


def sliding_status_report(window_seconds: int, slide_seconds: int) -> Report:
    """Hits per status in windows of arrival time sliding every ``slide_seconds``."""
    how = Slices.of_window(window_seconds, slide_seconds)

    def compute(e: DataFrame) -> DataFrame:
        return _count(e.select(batch_end(F.col("msg_ts"), slide_seconds).alias(how.end), "status_code"), how.end, "status_code")
    return Report("sliding_status", {how.end: "timestamp", "status_code": "int"}, compute, slices=how)


def total_reports(ranges: DataFrame | None,
                  which: Sequence[str] = ("status", "minute", "location")) -> list[Report]:
    """Running totals per status, minute and location (those in ``which``).

    All three together are counted in one aggregation with grouping sets."""
    if ranges is not None and set(which) == {"status", "minute", "location"}:
        prepared = geo.prepare_ranges(ranges)

        def located(e: DataFrame) -> DataFrame:
            return geo.locate(e, None, how="left", prepared=prepared)

        def named(rows: DataFrame) -> DataFrame:
            return rows.withColumn("report", F.concat("report", F.lit("_totals")))
        return JointReports([status_report(), minute_report(), location_report(prepared)],
                            lambda e: named(rp.report_counts(located(e))),
                            lambda e, keep: named(rp.report_rows(located(e), keep)))
    out = []
    if "status" in which:
        out.append(status_report())
    if "minute" in which:
        out.append(minute_report())
    if "location" in which and ranges is not None:
        out.append(location_report(geo.prepare_ranges(ranges)))
    return out


def start_log_reports(messages: DataFrame, reports: Sequence[Report], root: str, checkpoint: str,
                      handler: BatchHandler | None = None,
                      trigger: Mapping[str, object] | None = None, batch_seconds: int = 5,
                      clock: DataFrame | None = None, compact_every: int | None = None,
                      spread_to: int | None = None) -> tuple[StreamingQuery, str]:
    """Start the streaming log reports over a stream of topic messages.

    Copies of a message (same topic, partition and offset) count once; each batch is
    parsed once for all ``reports``; counts go to counter tables under ``root``. See
    ``start_counting`` for what ``handler`` is given."""
    by_offset = numbered(messages)
    arrivals = Arrivals("msg_ts", batch_seconds, clock, messages=by_offset, within=("line_index",))
    return start_counting(messages if by_offset else dedupe_messages(messages), message_rows, reports, root, checkpoint,
                          arrivals, handler, trigger, expand=lambda rows: rows.where("ip is not null"),
                          spread_to=spread_to, compact_every=compact_every)
