"""Hand on the counts of each batch or window of arrival time once, whole, when its time is over."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtally.functions.timekeys import MICROS_PER_SECOND
from logtally.operators.words import Slices, window_counts
from logtally.sinks.slots import BatchMemory


def utc(micros: int) -> datetime:
    return datetime.fromtimestamp(micros / MICROS_PER_SECOND, timezone.utc)


class Handover:
    """Holds back the counts of one report until their batch or window is complete.

    A window is complete once something has arrived after its end. A stream's clock counts as
    an arrival, so an idle stream goes on closing windows. Only the slices that an open window
    still needs are kept from batch to batch. What arrives for a window that was handed on
    before is in the stored totals, but the window is not handed on again. A key that has
    left a sliding window comes once more with count 0.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Mapping[str, str], slices: Slices,
                 merge: Callable[[DataFrame], DataFrame] | None = None, reach: int | None = None,
                 sort: Sequence[str] = ()):
        """``merge`` makes the rows of all windows from slices (default: their counts), in the last of
        which a slice matters ``reach`` slices after its own end."""
        self.slices, self.keys = slices, [k for k in keys if k != slices.end]
        self.step = slices.seconds * MICROS_PER_SECOND
        sliding = slices.per_window > 1
        self.reach = self.step * (reach if reach is not None else slices.per_window * sliding)
        self.merge = merge or (lambda held: window_counts(held, self.keys, slices, "total_count", departed=sliding))
        self.sort = sort or (slices.window_end, *self.keys)
        columns = ", ".join(f"`{k}` {t}" for k, t in keys.items())
        self.memory = BatchMemory(spark, path, f"{columns}, total_count bigint, clock_us bigint")

    def add(self, counts: DataFrame, arrived_us: int | None, batch_id: int) -> tuple[datetime, DataFrame] | None:
        """Add a batch's ``counts`` per slice, the latest of which arrived at ``arrived_us``.

        Returns the time up to which windows are now complete with the counts of those that
        were not before, sorted by window and key, or None where none has become complete."""
        held, before = self.memory.before(batch_id), None
        rows = counts.select(self.slices.end, *self.keys, "total_count")
        if held is not None:
            before = held.agg(F.max("clock_us")).first()[0]
            rows = rows.unionByName(held.where(F.col(self.slices.end).isNotNull()).drop("clock_us"))
        if before is not None:
            rows = rows.where(F.unix_micros(self.slices.end) + self.reach > before)
        now = before if arrived_us is None else max(arrived_us - arrived_us % self.step, before or 0)
        clock = counts.sparkSession.range(1).select(F.lit(now).cast("bigint").alias("clock_us"))
        still_open = rows.where(F.unix_micros(self.slices.end) + self.reach > F.lit(now).cast("bigint"))
        self.memory.keep(still_open.groupBy(self.slices.end, *self.keys).agg(F.sum("total_count").alias("total_count"))
                         .unionByName(clock, allowMissingColumns=True), batch_id)
        if before is None and now is not None:
            before = rows.agg(F.unix_micros(F.min(self.slices.end))).first()[0]
            before = now if before is None else min(before - self.step, now)
        return None if now == before else (utc(now), self._windows(rows, before, now))

    def rest(self) -> tuple[datetime, DataFrame] | None:
        """The windows still open after the last batch, for a stream that has come to its end."""
        held = self.memory.latest()
        if held is None:
            return None
        clock, last = held.agg(F.max("clock_us"), F.unix_micros(F.max(self.slices.end))).first()
        if last is None or last + (self.slices.per_window - 1) * self.step <= clock:
            return None
        end = last + (self.slices.per_window - 1) * self.step
        return utc(end), self._windows(held, clock, end)

    def _windows(self, held: DataFrame, after: int, until: int) -> DataFrame:
        counts = self.merge(held.where(F.col(self.slices.end).isNotNull()))
        end = F.unix_micros(self.slices.window_end)
        return counts.where((end > after) & (end <= until)).orderBy(*self.sort)
