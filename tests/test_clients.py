"""The active-client state machine: expiry rules, the stored-data fold and the stream."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logtally.operators.clients import HISTORY_COLUMNS, Expiry, add_parts, fold, held_states, update_history_stream
from logtally.plans import clients, topic_logs
from logtally.session import job_dir
from logtally.streaming.active_clients import client_history, live_states, start_active_clients, start_client_history
from logtally.streaming.runner import run_to_end
from tests.helpers import message_files

S = 1_000_000


@pytest.mark.parametrize("prior,events,now,expected", [
    (None, [1, 3], 5, (3, 2)),
    (None, [1], 500, (1, 1)),
    ((3, 2), [2], 10, (3, 3)),
    ((5, 2), [], 65, (5, 2)),      # exactly 60 s is not stale
    ((5, 2), [], 70, None),
    ((5, 2), [68], 70, None),      # events meeting stale state are lost
])
def test_expiry_rules(prior, events, now, expected):
    rule = Expiry.of(5, 60)
    # A state last touched at batch end 5 s (the batch holding its events).
    state = None if prior is None else (prior[0] * S, prior[1], 5 * S)
    batches = [(now * S, len(events), max(events) * S)] if events else []
    out = fold(state, batches, rule)
    if out is not None and rule.expires_at(out[2], out[0]) <= now * S:
        out = None
    assert (None if out is None else (out[0] // S, out[1])) == expected


def test_restart_starts_afresh():
    rule = Expiry.of(5, 60, "restart")
    out = fold((5 * S, 2, 5 * S), [(70 * S, 1, 68 * S)], rule)
    assert (out[0] // S, out[1]) == (68, 1)


def simulate(events, first, last, restart=False, batch=5 * S, ttl=60 * S):
    """Walk every batch in order, as the job's definition states it."""
    by_batch = {}
    for ip, b, ts in events:
        h, m = by_batch.setdefault(b, {}).get(ip, (0, None))
        by_batch[b][ip] = (h + 1, ts if m is None else max(m, ts))
    state, series, t = {}, [], first
    while t <= last:
        touched = by_batch.get(t, {})
        for ip, (h, m) in touched.items():
            if ip not in state:
                state[ip] = (m, h)
            elif t - state[ip][0] > ttl:
                if restart:
                    state[ip] = (m, h)
                else:
                    del state[ip]
            else:
                state[ip] = (max(state[ip][0], m), state[ip][1] + h)
        for ip in [k for k in state if k not in touched and t - state[k][0] > ttl]:
            del state[ip]
        series.append((t, len(state), sum(v[1] for v in state.values())))
        t += batch
    return state, series


def cut_stream(spark, folder, tmp_path, on_stale, end):
    """The live state after the messages came in four files, out of order, one per micro-batch."""
    src, schema = message_files(spark, folder, tmp_path, order=(3, 1, 4, 2))
    root, shown = job_dir(spark, "test-cut"), []
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    query, stream_id = start_active_clients(
        stream, root + "/states", root + "/checkpoint", on_stale=on_stale, trigger={"availableNow": True},
        handler=lambda time, batch, results: shown.append(results["active_clients"].collect()))
    run_to_end(query)
    found = live_states(spark, root + "/states", stream_id, end).collect()
    assert len(shown) == 4 and sorted(shown[-1]) == sorted(found)
    return found


def test_stream_fold_and_series_match_a_batch_by_batch_walk(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    ev = topic_logs.message_events(spark, folder).select(
        "ip", F.unix_micros("msg_ts").alias("a"), F.unix_micros("ts").alias("t")).collect()
    arrivals = [r[0] for r in spark.read.parquet(f"{folder}/log_messages.parquet")
                .select(F.unix_micros("msg_ts")).collect()]
    be = lambda a: a - a % (5 * S) + 5 * S
    events = [(r.ip, be(r.a), r.t) for r in ev]
    first, last = be(min(arrivals)), be(max(arrivals))
    for on_stale in ("drop", "restart"):
        state, series = simulate(events, first, last, on_stale == "restart")
        expected = {ip: (dt.datetime.fromtimestamp(m / S, dt.timezone.utc).replace(tzinfo=None), h)
                    for ip, (m, h) in state.items()}
        stream = clients._stream_clients(spark, folder, "test-clients", on_stale).collect()
        cut = cut_stream(spark, folder, tmp_path, on_stale, last)
        batch = clients.active_clients(spark, folder, on_stale).collect()
        assert {r.ip: (r.last_seen, r.hits) for r in stream} == expected
        assert {r.ip: (r.last_seen, r.hits) for r in cut} == expected
        assert {r.ip: (r.last_seen, r.hits) for r in batch} == expected
    _, series = simulate(events, first, last)
    got = clients.live_client_counts(spark, folder).orderBy("batch_end").collect()
    assert [(r.live_ips, r.live_hits) for r in got] == [(n, h) for _, n, h in series]


@pytest.mark.parametrize("order", [(1,), (3, 1, 4, 2)])
def test_history_holds_the_live_state_after_every_batch(spark, data_root, tmp_path, order):
    folder = str(data_root / "sf0.001")
    src, schema = message_files(spark, folder, tmp_path, order=order)
    root, shown = job_dir(spark, "test-history"), []
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    query, stream_id = start_client_history(stream, root + "/s", root + "/c", trigger={"availableNow": True},
                                            handler=lambda time, batch, results: shown.append(results["active_clients"].count()))
    run_to_end(query)
    history = [(r.ip, r.valid_from, r.valid_to, r.hits) for r in client_history(spark, root + "/s", stream_id).collect()]
    assert all(begin < end for _, begin, end, _ in history) and len(shown) == len(order)
    ordered = sorted(history)
    assert all(a[0] != b[0] or a[2] <= b[1] for a, b in zip(ordered, ordered[1:]))
    changes = {}
    for _, begin, end, hits in history:
        for time, sign in ((begin, 1), (end, -1)):
            ips, total = changes.get(time, (0, 0))
            changes[time] = (ips + sign, total + sign * hits)
    ips = total = 0
    for r in sorted(clients.live_client_counts(spark, folder).collect()):
        more = changes.pop(r.batch_end, (0, 0))
        ips, total = ips + more[0], total + more[1]
        assert (r.live_ips, r.live_hits) == (ips, total)


class KeptState:
    """Stands in for the state that Spark keeps for an address."""
    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


@pytest.mark.parametrize("on_stale", ["drop", "restart"])
def test_old_batches_are_folded_into_one_state(on_stale):
    draw, rule, state = random.Random(3), Expiry.of(5, 60, on_stale), KeptState()
    batches = [(t, draw.randrange(1, 4), t - draw.randrange(30 * S)) for t in range(5 * S, 20_000 * S, 5 * S) if draw.random() < 0.15]
    late = [batches.pop(i) for i in range(len(batches) - 5, 5, -7)][::-1]
    seen = []
    for part in batches:
        new = [part] + [late.pop(0) for _ in late[:1] if late[0][0] < part[0]]
        seen += new
        found = add_parts(state, [pd.DataFrame(new, columns=["batch_us", "h", "m_us"])], rule, 600 * S)
        assert fold(found.before, found.parts, rule) == fold(None, sorted(seen), rule)
        held = held_states(found.parts, rule, found.before)
        assert held == held_states(sorted(seen), rule)[len(held_states(sorted(seen), rule)) - len(held):]
        assert len(state.get[0]) <= 121
    assert not late and state.get[3]


def test_history_of_an_address_comes_in_one_untyped_frame():
    rule, state = Expiry.of(5, 60), KeptState()
    update = update_history_stream(rule)

    def changed(*parts):
        frame, = update(("1.0.0.1",), [pd.DataFrame(parts, columns=["batch_us", "h", "m_us"])], state)
        assert list(frame.columns) == HISTORY_COLUMNS and {str(t) for t in frame.dtypes} == {"object"}
        return [tuple(row) for row in frame.itertuples(index=False)]
    assert changed((5 * S, 2, 4 * S), (10 * S, 1, 9 * S)) == [
        ("1.0.0.1", 5 * S, 10 * S, 4 * S, 2, 5 * S), ("1.0.0.1", 10 * S, 70 * S, 9 * S, 3, 5 * S)]
    # These events meet expired state and are lost: the state before them stands as it was.
    assert changed((70 * S, 4, 69 * S)) == [("1.0.0.1", 10 * S, 70 * S, 9 * S, 3, 10 * S)]
