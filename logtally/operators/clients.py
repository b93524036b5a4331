"""Active clients: hits and last-seen event time per address, expiring when idle.

State per address is ``(last_seen, hits)``, updated once per fixed batch of arrival time.
At batch end ``t`` a state is stale when ``t − last_seen`` exceeds the expiry. In each
batch, in order, for each address: without events, stale state is removed and fresh state
kept; with events and no state, the state becomes (latest event time, events), however
old; with events and stale state, the state is removed and the events are lost (or, with
``on_stale="restart"``, the state starts afresh from the events); otherwise the times
are maxed and the hits added.

Idle batches need not be visited: a state last touched at batch end ``p`` with last-seen
time ``L`` expires at ``X = max(p + B, (floor((L + ttl) / B) + 1) · B)``, the first batch end
after ``p`` at which it is stale. The next batch with events, ending at ``t``, merges when
``t < X``, meets stale state when ``t = X``, and finds no state when ``t > X``.

The fold is plain Python over one address's batches, which a per-batch reduction has
already cut to at most one row per batch; it serves both the streaming job (state kept
by Spark between micro-batches) and the replay over stored data (addresses one after another).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from logtally.functions.timekeys import batch_end

# Code of this module runs in Python workers; ship it with the functions that use it,
# so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICROS = 1_000_000
#: Rows handed back to Spark at a time.
CHUNK_ROWS = 50_000


@dataclass(frozen=True)
class Expiry:
    """Batch length and expiry in microseconds, and what events meeting stale state do."""
    batch_us: int
    ttl_us: int
    restart: bool = False

    @classmethod
    def of(cls, batch_seconds: int, ttl_seconds: int, on_stale: str = "drop") -> "Expiry":
        if on_stale not in ("drop", "restart"):
            raise ValueError("on_stale must be 'drop' or 'restart'")
        return cls(batch_seconds * MICROS, ttl_seconds * MICROS, on_stale == "restart")

    def expires_at(self, touched_us: int, last_seen_us: int) -> int:
        """First batch end after ``touched_us`` at which the state is stale."""
        return max(touched_us + self.batch_us,
                   ((last_seen_us + self.ttl_us) // self.batch_us + 1) * self.batch_us)


State = tuple[int, int, int]  # (last_seen_us, hits, touched_us)


def fold(state: State | None, batches: Iterable[tuple[int, int, int]], rule: Expiry,
         changes: list[tuple[int, int, int]] | None = None) -> State | None:
    """Apply batches ``(batch_end_us, hits, latest_ts_us)``, in time order, to a state.

    When ``changes`` is given, ``(batch_end_us, Δaddresses, Δhits)`` is appended for every
    change of the live state, expiries at idle batches included (except the expiry of
    the returned state, which the caller adds if it wants it)."""
    for t, h, m in batches:
        if state is not None:
            last, hits, touched = state
            x = rule.expires_at(touched, last)
            if t < x:
                state = (max(last, m), hits + h, t)
                if changes is not None:
                    changes.append((t, 0, h))
                continue
            if changes is not None:
                changes.append((x, -1, -hits))
            if t == x and not rule.restart:
                state = None
                continue
        state = (m, h, t)
        if changes is not None:
            changes.append((t, 1, h))
    return state


def held_states(batches: Iterable[tuple[int, int, int]], rule: Expiry,
                state: State | None = None) -> list[tuple[int, int, int, int]]:
    """Every state that an address held over its ``batches``, in time order: the end of the batch
    that set it, that of the batch that changed or removed it, last-seen time and hits.

    It begins with ``state``, if any. The last state ends when it expires."""
    held = []
    for batch in batches:
        if state is not None:
            last, hits, touched = state
            held.append((touched, min(batch[0], rule.expires_at(touched, last)), last, hits))
        state = fold(state, [batch], rule)
    if state is not None:
        last, hits, touched = state
        held.append((touched, rule.expires_at(touched, last), last, hits))
    return held


def client_batches(events: DataFrame, batch_seconds: int, arrival_col: str = "msg_ts") -> DataFrame:
    """Per address and fixed batch of arrival: ``batch_us``, events ``h`` and latest ``m_us``.

    This is the per-batch reduction before any state is touched; a hot address becomes
    one row per batch, however many events it sends."""
    return (events.groupBy("ip", batch_end(F.col(arrival_col), batch_seconds).alias("_be"))
            .agg(F.count(F.lit(1)).alias("h"), F.max("ts").alias("_m"))
            .select("ip", F.unix_micros("_be").alias("batch_us"), "h", F.unix_micros("_m").alias("m_us")))


FINAL_SCHEMA = "ip string, last_seen_us long, hits long, touched_us long, expires_us long"
CHANGE_SCHEMA = "batch_us long, d_ips long, d_hits long"


def by_address(pdfs: Iterable[pd.DataFrame]) -> Iterator[tuple[str, Iterator[tuple[int, int, int]]]]:
    """Each address with its batches, from chunks of rows sorted by address and batch."""
    rows = (row for pdf in pdfs for row in zip(*(pdf[c].tolist() for c in ("ip", "batch_us", "h", "m_us"))))
    for ip, own in groupby(rows, key=itemgetter(0)):
        yield ip, (row[1:] for row in own)


def _in_order(batches: DataFrame) -> DataFrame:
    """Each address's batches in one partition, in time order, so that a task folds them as they pass."""
    return batches.repartition("ip").sortWithinPartitions("ip", "batch_us")


def _frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    rows = iter(rows)
    while chunk := list(islice(rows, CHUNK_ROWS)):
        yield pd.DataFrame(chunk, columns=columns)


def final_states(batches: DataFrame, rule: Expiry) -> DataFrame:
    """Each address's state after its last batch with events, with its expiry time
    (addresses whose last events were lost have no row)."""
    def states(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ((ip, fold(None, own, rule)) for ip, own in by_address(pdfs))
        return _frames(((ip, *s, rule.expires_at(s[2], s[0])) for ip, s in found if s is not None),
                       ["ip", "last_seen_us", "hits", "touched_us", "expires_us"])
    return _in_order(batches).mapInPandas(states, FINAL_SCHEMA)


def state_changes(batches: DataFrame, rule: Expiry) -> DataFrame:
    """Every change of the live set: ``(batch_us, Δaddresses, Δhits)`` per address event."""
    def changes(pdfs: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, int]]:
        for _, own in by_address(pdfs):
            found: list[tuple[int, int, int]] = []
            s = fold(None, own, rule, found)
            yield from found
            if s is not None:
                yield rule.expires_at(s[2], s[0]), -1, -s[1]
    return _in_order(batches).mapInPandas(lambda pdfs: _frames(changes(pdfs), ["batch_us", "d_ips", "d_hits"]), CHANGE_SCHEMA)


def live_at(final: DataFrame, end_us) -> DataFrame:
    """Addresses live after the batch ending at ``end_us``: ``ip, last_seen, hits``."""
    return (final.where(F.col("expires_us") > end_us)
            .select("ip", F.timestamp_micros("last_seen_us").alias("last_seen"), "hits"))


def running_totals(deltas: DataFrame, start_us: int, end_us: int, step_us: int,
                   chunk_steps: int = 720) -> DataFrame:
    """Running sums of ``d_ips``/``d_hits`` at every step from ``start_us`` to ``end_us``.

    The series is generated in parallel with ``spark.range``; sums are taken within
    chunks of ``chunk_steps`` steps and offset by the totals of all earlier chunks,
    computed over one row per chunk, so no task holds the whole series."""
    spark = deltas.sparkSession
    n = (end_us - start_us) // step_us + 1
    per_step = (deltas.where((F.col("batch_us") >= start_us) & (F.col("batch_us") <= end_us))
                .groupBy(((F.col("batch_us") - start_us) / step_us).cast("long").alias("i"))
                .agg(F.sum("d_ips").alias("d_ips"), F.sum("d_hits").alias("d_hits")))
    grid = spark.range(n).withColumnRenamed("id", "i")
    steps = (grid.join(per_step, "i", "left").fillna(0, ["d_ips", "d_hits"])
             .withColumn("chunk", (F.col("i") / chunk_steps).cast("long")))
    w = Window.partitionBy("chunk").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    inner = steps.select("i", "chunk", F.sum("d_ips").over(w).alias("ips"), F.sum("d_hits").over(w).alias("hits"))
    chunks = steps.groupBy("chunk").agg(F.sum("d_ips").alias("ci"), F.sum("d_hits").alias("ch"))
    wc = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select("chunk", F.coalesce(F.sum("ci").over(wc), F.lit(0)).alias("oi"),
                            F.coalesce(F.sum("ch").over(wc), F.lit(0)).alias("oh"))
    return (inner.join(offsets, "chunk")
            .select(F.timestamp_micros(F.lit(start_us) + F.col("i") * step_us).alias("batch_end"),
                    (F.col("ips") + F.col("oi")).cast("bigint").alias("live_ips"),
                    (F.col("hits") + F.col("oh")).cast("bigint").alias("live_hits")))


PART_SCHEMA = "ip string, batch_us long, h long, m_us long"


def reduce_chunks(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut chunks of events (ip, batch_us, ts_us) to one row per address and batch, before any shuffle."""
    for pdf in pdfs:
        yield (pdf.groupby(["ip", "batch_us"], as_index=False, sort=False)
               .agg(h=("ts_us", "size"), m_us=("ts_us", "max")))


def merge_parts(parts: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Add up the parts ``(batch_end_us, hits, latest_ts_us)`` of each batch, in time order."""
    merged: dict[int, tuple[int, int]] = {}
    for t, h, m in parts:
        hits, latest = merged.get(t, (0, m))
        merged[t] = (hits + h, max(latest, m))
    return [(t, *merged[t]) for t in sorted(merged)]


@dataclass
class Batches:
    """An address's batches in time order, after ``before``: its state after the batches up to ``folded_us``."""
    parts: list[tuple[int, int, int]]
    changed_us: int
    before: State | None = None
    folded_us: int | None = None


def add_parts(state, pdfs: Iterable[pd.DataFrame], rule: Expiry, keep_us: int | None) -> Batches:
    """Add new parts to an address's batches in ``state``.

    With ``keep_us``, batches so long before the newest one are folded into one state, and parts
    that come for them later are left out."""
    *columns, base = state.get if state.exists else ([], [], [], [])
    folded, before = (base[0], tuple(base[1:]) or None) if base else (None, None)
    new = [part for pdf in pdfs for part in zip(pdf["batch_us"].tolist(), pdf["h"].tolist(), pdf["m_us"].tolist())
           if folded is None or part[0] > folded]
    parts = merge_parts([*zip(*columns), *new])
    changed = min((t for t, _, _ in new), default=parts[-1][0])
    found = Batches(parts, changed, before, folded)
    if keep_us is not None and parts[0][0] < parts[-1][0] - keep_us:
        old = [part for part in parts if part[0] < parts[-1][0] - keep_us]
        parts, folded, before = parts[len(old):], old[-1][0], fold(before, old, rule)
    state.update((*[list(column) for column in zip(*parts)], [] if folded is None else [folded, *(before or ())]))
    return found


def update_state_stream(rule: Expiry, keep_us: int | None = None):
    """The ``applyInPandasWithState`` function for a stream of per-address batch rows.

    The state is the address's batches so far, or those of the last ``keep_us``. Each call adds the new parts and folds all
    batches in time order, so the outcome is the same however the stream is cut and in
    whatever order its messages come. It emits the new state with its expiry, or
    ``live = false`` where the last events were lost."""
    def update(key: tuple, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        batches = add_parts(state, pdfs, rule, keep_us)
        s = fold(batches.before, batches.parts, rule)
        last, hits, touched = s or (0, 0, batches.parts[-1][0])
        yield pd.DataFrame({"ip": [key[0]], "last_seen_us": [last], "hits": [hits], "touched_us": [touched],
                            "expires_us": [rule.expires_at(touched, last) if s else 0], "live": [s is not None]})
    return update


def update_history_stream(rule: Expiry, keep_us: int | None = None):
    """The ``applyInPandasWithState`` function that keeps the history of each address's states.

    It emits the states that new parts change: those from ``replaces_us`` on, which take the
    place of what was emitted before. Without any, one row without ``from_us`` says so."""
    def update(key: tuple, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        batches = add_parts(state, pdfs, rule, keep_us)
        held = held_states(batches.parts, rule, batches.before)
        since = max((begin for begin, *_ in held if begin < batches.changed_us), default=batches.changed_us)
        rows = [row for row in held if row[0] >= since] or [(None,) * 4]
        # Made in one step and without column types: for most addresses, the frame takes longer than the fold.
        yield pd.DataFrame([(key[0], *row, since) for row in rows], columns=HISTORY_COLUMNS, dtype=object)
    return update


HISTORY_COLUMNS = ["ip", "from_us", "to_us", "last_seen_us", "hits", "replaces_us"]
HISTORY_SCHEMA = "ip string, from_us long, to_us long, last_seen_us long, hits long, replaces_us long"
STREAM_OUTPUT_SCHEMA = "ip string, last_seen_us long, hits long, touched_us long, expires_us long, live boolean"
STREAM_STATE_SCHEMA = "batch_us array<long>, h array<long>, m_us array<long>, folded array<long>"
