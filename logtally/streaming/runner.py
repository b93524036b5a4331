"""The common shape of the counting jobs: prepare each batch once, count, store, hand on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.timekeys import batch_end
from logtally.operators.words import Slices, in_windows, window_counts
from logtally.sinks.counters import ReportTable, stream_identity
from logtally.sinks.handlers import BatchHandler
from logtally.streaming.handover import Handover, utc
from logtally.streaming.seen import SeenMessages


@dataclass
class Report:
    """One count kept by a job: its key columns (name to SQL type) and how to compute it
    from the prepared rows of a batch (returning the keys and ``total_count``, plus a
    ``sketch`` column when ``sketch`` is set). A report per batch or window of arrival time
    counts per slice and names its ``slices``; for ``merge`` and ``reach`` see ``Handover``."""
    name: str
    keys: Mapping[str, str]
    compute: Callable[[DataFrame], DataFrame]
    sort: Sequence[str] = field(default_factory=tuple)
    sketch: bool = False
    slices: Slices | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    reach: int | None = None


class JointReports(list[Report]):
    """Reports counted together: ``count`` gives the rows of all, told apart by ``report``.

    ``rows``, if given, makes of events and the columns to keep one row per report that counts them."""

    def __init__(self, reports: Iterable[Report], count: Callable[[DataFrame], DataFrame],
                 rows: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None):
        super().__init__(reports)
        self.count_all, self.rows = count, rows


@dataclass(frozen=True)
class Arrivals:
    """How a stream's rows arrive: ``time`` holds the arrival time and ``seconds`` is the length of a
    batch, by which running totals are timed. ``clock``, a stream with a ``timestamp``, ticks while
    nothing arrives. With ``messages``, rows carry their message's coordinates, copies of a message
    are left out, and ``within`` tells the rows of one message apart."""
    time: str
    seconds: int = 5
    clock: DataFrame | None = None
    messages: bool = False
    within: tuple[str, ...] = ()


def report_table(spark: SparkSession, path: str, reports: Sequence[Report]) -> ReportTable:
    """The table holding the counts of ``reports``."""
    return ReportTable(spark, path, {r.name: r.keys for r in reports}, any(r.sketch for r in reports))


def start_counting(stream: DataFrame, prepare: Callable[[DataFrame], DataFrame],
                   reports: Sequence[Report], root: str, checkpoint: str, arrivals: Arrivals,
                   handler: BatchHandler | None = None,
                   trigger: Mapping[str, object] | None = None,
                   expand: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                   spread_to: int | None = None, compact_every: int | None = None) -> tuple[StreamingQuery, str]:
    """Start a streaming query that adds each batch's counts to the report table ``root``.

    ``prepare`` is applied to the stream itself, so its plan is built once for the query rather
    than once per micro-batch; ``expand`` turns a batch's new rows into those the reports count.
    ``handler`` gets, for a running total, what the micro-batch adds, and for a report per batch
    or window, each one once it is complete, whole (see ``Handover``); a stream that catches up
    may complete several at once, told apart by their end. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (default: a micro-batch as soon as the previous one ends).
    ``spread_to`` spreads each batch over that many tasks before ``prepare``, for sources with
    few partitions (a replayed file). ``compact_every`` compacts the table after so many
    batches. Returns the query and the stream's identity, under which its batches are stored.
    """
    spark = stream.sparkSession
    table = report_table(spark, root, reports).create()
    stream_id = stream_identity(spark, checkpoint)
    seen = SeenMessages(spark, f"{_memory(root, stream_id)}/seen") if arrivals.messages else None
    waiting = handovers(spark, root, stream_id, reports) if handler else {}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = seen.new_rows(batch, batch_id, arrivals.within) if seen else batch
        if seen or handler or not isinstance(reports, JointReports):
            rows = rows.persist()
        try:
            counted = expand(rows)
            if isinstance(reports, JointReports):
                table.store(reports.count_all(counted), stream_id, batch_id)
            else:
                table.add({r.name: r.compute(counted) for r in reports}, stream_id, batch_id)
            if seen:
                seen.remember(rows, batch_id)
            if handler:
                latest = rows.agg(F.unix_micros(F.max(arrivals.time)), F.unix_micros(
                    batch_end(F.max(arrivals.time), arrivals.seconds))).first()
                hand_on(latest[0], latest[1], batch_id)
        finally:
            rows.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    def hand_on(arrived_us: int | None, end_us: int | None, batch_id: int) -> None:
        totals = {r.name: table.part(r.name, stream_id, batch_id).orderBy(*r.sort) for r in reports if not r.slices}
        if totals and end_us is not None:
            handler(utc(end_us), batch_id, totals)
        for name, handover in waiting.items():
            complete = handover.add(table.part(name, stream_id, batch_id), arrived_us, batch_id)
            if complete:
                handler(complete[0], batch_id, {name: complete[1]})

    rows = prepare(stream.repartition(spread_to) if spread_to else stream)
    if arrivals.clock is not None:
        # Ticks have no message; numbers of their own keep them apart.
        number = [F.unix_micros("timestamp").alias("msg_offset")] if arrivals.messages else []
        rows = rows.unionByName(arrivals.clock.select(F.col("timestamp").alias(arrivals.time), *number),
                                allowMissingColumns=True)
    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(), stream_id


def _memory(root: str, stream_id: str) -> str:
    return f"{root.rstrip('/')}_memory/{stream_id}"


def handovers(spark: SparkSession, root: str, stream_id: str, reports: Sequence[Report]) -> dict[str, Handover]:
    """What the stream holds back of its reports per batch or window."""
    return {r.name: Handover(spark, f"{_memory(root, stream_id)}/{r.name}", r.keys, r.slices, r.merge, r.reach, r.sort)
            for r in reports if r.slices and not r.sketch}


def hand_on_rest(spark: SparkSession, root: str, stream_id: str, reports: Sequence[Report], handler: BatchHandler) -> None:
    """Hand on the batches and windows left open by a stream that has come to its end."""
    for name, handover in handovers(spark, root, stream_id, reports).items():
        if rest := handover.rest():
            handler(rest[0], -1, {name: rest[1]})


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a finite (``availableNow``) query to finish, however long it takes; fail if it errs."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class ReportView:
    """One report of a report table."""

    def __init__(self, table: ReportTable, report: Report):
        self.table, self.name, self.report = table, report.name, report

    def totals(self, stream_id: str | None = None) -> DataFrame:
        """The total of each key; for a report per window, of each window and key."""
        how = self.report.slices
        if self.report.merge:
            return self.report.merge(self.table.deltas(self.name, stream_id))
        if how is None or how.per_window == 1:
            return self.table.totals(self.name, stream_id)
        keys = [k for k in self.report.keys if k != how.end]
        return window_counts(self.table.deltas(self.name, stream_id), keys, how, "total_count")

    def lookup(self, **key) -> DataFrame:
        return self.table.lookup(self.name, **key)

    def estimates(self, out: str = "distinct_est") -> DataFrame:
        """Per key or window: the count and the estimate of distinct values."""
        how, rows = self.report.slices, self.table.deltas(self.name)
        keys = list(self.report.keys)
        if how is not None:
            rows, keys = in_windows(rows, how), [how.window_end, *[k for k in keys if k != how.end]]
        return self.table.merge_sketches(rows, keys, out)


def counter_tables(spark: SparkSession, root: str, reports: Sequence[Report]) -> dict[str, ReportView]:
    """Each report of the table ``root``, by name."""
    table = report_table(spark, root, reports)
    return {r.name: ReportView(table, r) for r in reports}
