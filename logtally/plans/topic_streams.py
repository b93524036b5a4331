"""Streaming log reports replayed over stored topic messages (table ``log_messages``).

Each job runs the streaming query of ``logtally.streaming`` over the stored table, read
as a stream by the file source, until everything has been read (``availableNow``), and
returns what the query stored: running totals, per-batch reports or window counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtally.operators import reports as rp
from logtally.plans.stored_logs import ranges as stored_ranges, run_log_reports
from logtally.session import job_dir
from logtally.sinks.handlers import BatchHandler, print_batch
from logtally.sources.tables import LOG_FILES, LOG_MESSAGES, read_table, stream_in_parts, stream_table
from logtally.streaming import log_reports as lr
from logtally.streaming.runner import Report, ReportView, counter_tables, hand_on_rest, run_to_end

REPLAY = {"availableNow": True}
#: Rows printed of each batch's counts.
PREVIEW = 10


def replay_reports(spark: SparkSession, folder: str, name: str, reports: Sequence[Report],
                   handler: BatchHandler | None = None) -> dict[str, ReportView]:
    """Run the streaming log reports over the stored messages; return their tables.

    ``handler`` is given each batch's counts; by default their first rows are printed."""
    root, handler = job_dir(spark, name), handler or print_batch(PREVIEW)
    q, stream_id = lr.start_log_reports(stream_table(spark, folder, LOG_MESSAGES), reports,
                                        root + "/tables", root + "/checkpoint", handler, trigger=REPLAY,
                                        spread_to=spark.sparkContext.defaultParallelism)
    run_to_end(q)
    hand_on_rest(spark, root + "/tables", stream_id, reports, handler)
    return counter_tables(spark, root + "/tables", reports)


def _ranges(spark: SparkSession, folder: str) -> DataFrame:
    return stored_ranges(spark, folder)


def _combined(tables: dict[str, ReportView]) -> DataFrame:
    return rp.combined_reports(tables["status_totals"].totals(), tables["minute_totals"].totals(),
                               tables["location_totals"].totals())


def log_reports_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per status, minute and location after the whole topic is read."""
    tables = replay_reports(spark, folder, "log_reports_stream", lr.total_reports(_ranges(spark, folder)))
    return _combined(tables)


def stream_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    return replay_reports(spark, folder, "stream_status_totals",
                          lr.total_reports(None, ["status"]))["status_totals"].totals()


def stream_minute_totals(spark: SparkSession, folder: str) -> DataFrame:
    return replay_reports(spark, folder, "stream_minute_totals",
                          lr.total_reports(None, ["minute"]))["minute_totals"].totals()


def stream_location_totals(spark: SparkSession, folder: str) -> DataFrame:
    return replay_reports(spark, folder, "stream_location_totals",
                          lr.total_reports(_ranges(spark, folder), ["location"]))["location_totals"].totals()


def status_total_lookup(spark: SparkSession, folder: str, status_code: int = 200) -> DataFrame:
    """The running total of one status, kept by the streaming status report."""
    t = replay_reports(spark, folder, "status_total_lookup", lr.total_reports(None, ["status"]))
    return t["status_totals"].lookup(status_code=status_code)


def minute_total_lookup(spark: SparkSession, folder: str, epoch_minute: int = 29540880) -> DataFrame:
    """The running total of one event minute (default 2026-03-02 12:00 UTC)."""
    t = replay_reports(spark, folder, "minute_total_lookup", lr.total_reports(None, ["minute"]))
    return t["minute_totals"].lookup(epoch_minute=epoch_minute)


def location_total_lookup(spark: SparkSession, folder: str, country: str = "US",
                          city: str = "<empty>") -> DataFrame:
    """The running total of one (country, city), compared exactly."""
    t = replay_reports(spark, folder, "location_total_lookup",
                       lr.total_reports(_ranges(spark, folder), ["location"]))
    return t["location_totals"].lookup(country=country, city=city)


def _per_batch(spark: SparkSession, folder: str, which: str, keys: Sequence[str]) -> DataFrame:
    rng = _ranges(spark, folder) if which == "location" else None
    t = replay_reports(spark, folder, f"batch_{which}_reports", lr.per_batch_reports(rng, 5, [which]))
    return t[f"batch_{which}"].totals().select(*keys, F.col("total_count").alias("count"))


def batch_status_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each 5-second batch's hits per status."""
    return _per_batch(spark, folder, "status", ["batch_end", "status_code"])


def batch_minute_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each 5-second batch's hits per event minute, late events included."""
    return _per_batch(spark, folder, "minute", ["batch_end", "epoch_minute"])


def batch_location_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each 5-second batch's located hits per country and city."""
    return _per_batch(spark, folder, "location", ["batch_end", "country", "city"])


def sliding_status_counts(spark: SparkSession, folder: str, window_seconds: int = 30,
                          slide_seconds: int = 10) -> DataFrame:
    """Hits per status in windows of arrival time (30 s sliding every 10 s by default)."""
    t = replay_reports(spark, folder, "sliding_status_counts",
                       [lr.sliding_status_report(window_seconds, slide_seconds)])
    return t["sliding_status"].totals().select("window_end", "status_code",
                                               F.col("total_count").alias("count"))


def merge_file_reports(spark: SparkSession, lines: DataFrame, range_table: DataFrame,
                       tables: dict[str, ReportView], merge_id: str, staging: str) -> None:
    """Add the status, minute and location counts of archived log lines to running-total
    tables, key by key. The counts are stored as a partition named after ``merge_id``, so
    running the same merge again replaces it and adds nothing."""
    combined = run_log_reports(spark, lines, range_table, staging)

    def one(name: str, cols: Sequence[str]) -> DataFrame:
        return combined.where(F.col("report") == name).select(*cols, "total_count")

    table = tables["status_totals"].table
    table.add({"status_totals": one("status", ["status_code"]),
               "minute_totals": one("minute", ["epoch_minute"]),
               "location_totals": one("location", ["country", "city"])}, f"merge-{merge_id}", 0)


def backfill_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals kept from the live topic with the reports of the archived files merged in."""
    rng = _ranges(spark, folder)
    tables = replay_reports(spark, folder, "backfill_totals", lr.total_reports(rng))
    lines = read_table(spark, folder, LOG_FILES).select("value")
    staging = job_dir(spark, "backfill_files")
    merge_file_reports(spark, lines, rng, tables, "log_files", staging)
    return _combined(tables)


def compact_report_tables(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """The running totals of the topic, kept as one snapshot that takes the place of all batches' counts.

    The messages come in ``parts`` batches by arrival. The tables are compacted after every second
    one, while messages are still to come, and once more after the last."""
    root, reports = job_dir(spark, "compact_report_tables"), lr.total_reports(_ranges(spark, folder))
    messages = stream_in_parts(read_table(spark, folder, LOG_MESSAGES), "msg_ts", parts, root + "/messages")
    q, _ = lr.start_log_reports(messages, reports, root + "/tables", root + "/checkpoint", print_batch(PREVIEW),
                                trigger=REPLAY, compact_every=2)
    run_to_end(q)
    tables = counter_tables(spark, root + "/tables", reports)
    tables["status_totals"].table.compact()
    return _combined(tables)


def event_table_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored messages into a typed event table and a quarantine; return the
    event table as written."""
    from logtally.streaming.ingest import EVENT_SCHEMA, read_ingested, start_event_ingest
    root = job_dir(spark, "event_table_ingest")
    q, _ = start_event_ingest(stream_table(spark, folder, LOG_MESSAGES), root + "/events",
                              root + "/quarantine", root + "/checkpoint", trigger=REPLAY,
                              spread_to=spark.sparkContext.defaultParallelism)
    run_to_end(q)
    return read_ingested(spark, root + "/events", EVENT_SCHEMA)
