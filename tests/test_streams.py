"""Streaming jobs: windows, per-batch counts, and totals that survive cuts and restarts."""

import datetime as dt
import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from logtally.operators import reports as rp, words as wd
from logtally.plans import topic_logs
from logtally.session import job_dir
from logtally.sinks.counters import ReportTable
from logtally.streaming import log_reports as lr, words as sw
from logtally.streaming.runner import counter_tables, hand_on_rest, run_to_end
from logtally.streaming.seen import SeenMessages
from tests.helpers import message_files

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def test_sliding_window_keeps_departed_words_with_zero(spark):
    lines = spark.createDataFrame([("a", T0), ("b", T0), ("b", T0 + dt.timedelta(seconds=2)),
                                   ("c", T0 + dt.timedelta(seconds=2))], "value string, arrival_ts timestamp")
    counts = wd.windowed_counts(wd.words(lines, keep=["arrival_ts"], stop_words=()), "arrival_ts", ["word"], 4, 2)
    got = sorted((int((r.window_end - T0).total_seconds()), r.word, r["count"])
                 for r in wd.keep_departed(counts, ["word"], 2).collect())
    assert got == [(2, "a", 1), (2, "b", 1), (4, "a", 1), (4, "b", 2), (4, "c", 1),
                   (6, "a", 0), (6, "b", 1), (6, "c", 1)]


def line_stream(spark, folder, batches):
    """A stream with one batch of lines for each of ``batches``: lists of (text, seconds after T0)."""
    schema = "value string, arrival_ts timestamp"
    for lines in batches:
        rows = [(text, T0 + dt.timedelta(seconds=at)) for text, at in lines]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.01)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def handed_on(spark, stream, report, clock=None):
    """What a callback is given by a job that runs to its end: (time, rows) of each call."""
    root, calls = job_dir(spark, "test-handed-on"), []

    def handler(batch_time, batch_id, results):
        calls.append((seconds(batch_time.replace(tzinfo=None)), [
            (seconds(r[0]), *r[1:]) for r in results[report.name].collect()]))
    q, stream_id = sw.start_line_word_counts(stream, report, root + "/t", root + "/c", handler=handler,
                                             trigger={"availableNow": True}, stop_words=(), clock=clock)
    run_to_end(q)
    hand_on_rest(spark, root + "/t", stream_id, [report], handler)
    return calls


def seconds(time):
    return int((time - T0).total_seconds())


def test_one_batch_of_words_sorted(spark, tmp_path):
    stream = line_stream(spark, str(tmp_path / "lines"), [[(v, 0) for v in ["a", "b", "hello", "world", "hello", "b"]]])
    assert handed_on(spark, stream, sw.batch_word_report(5)) == [
        (5, [(5, "a", 1), (5, "b", 2), (5, "hello", 2), (5, "world", 1)])]


def test_callbacks_get_each_batch_once_and_whole(spark, tmp_path):
    stream = line_stream(spark, str(tmp_path / "lines"), [
        [("a b", 0)], [("a", 4)], [("b", 5), ("a", 3)], [("late", 1), ("c", 17)]])
    assert handed_on(spark, stream, sw.batch_word_report(5)) == [
        (5, [(5, "a", 3), (5, "b", 1)]), (15, [(10, "b", 1)]), (20, [(20, "c", 1)])]


def test_callbacks_get_each_window_whole_with_departed_words(spark, tmp_path):
    stream = line_stream(spark, str(tmp_path / "lines"), [[("a b", 0)], [("b", 2), ("c", 3)], [("c", 4)], [("d", 9)]])
    assert handed_on(spark, stream, sw.window_word_report(4, 2)) == [
        (2, [(2, "a", 1), (2, "b", 1)]),
        (4, [(4, "a", 1), (4, "b", 2), (4, "c", 1)]),
        (8, [(6, "a", 0), (6, "b", 1), (6, "c", 2), (8, "b", 0), (8, "c", 1)]),
        (12, [(10, "c", 0), (10, "d", 1), (12, "d", 1)])]


def test_callbacks_of_running_totals_get_what_the_batch_adds(spark, data_root, tmp_path):
    src, schema = message_files(spark, str(data_root / "sf0.001"), tmp_path)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    root, reports, calls = job_dir(spark, "test-added"), lr.total_reports(None, ["status"]), []
    q, _ = lr.start_log_reports(stream, reports, root + "/t", root + "/c", trigger={"availableNow": True},
                                handler=lambda time, batch, results: calls.append((time, results["status_totals"].collect())))
    run_to_end(q)
    total = counter_tables(spark, root + "/t", reports)["status_totals"].totals().collect()
    assert sum((Counter(dict(map(tuple, rows))) for _, rows in calls), Counter()) == Counter(dict(map(tuple, total)))
    assert all(rows == sorted(rows) for _, rows in calls)
    last = [spark.read.parquet(f"{src}/part{i}").agg(F.max("msg_ts")).first()[0] for i in (1, 2, 3)]
    for (time_, _), latest in zip(calls, last):
        assert 0 < time_.replace(tzinfo=None).timestamp() - latest.timestamp() <= 5 and time_.second % 5 == 0


def test_an_idle_stream_goes_on_closing_windows(spark, tmp_path):
    lines = line_stream(spark, str(tmp_path / "lines"), [[("a", 0)]])
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1)
             .option("startTimestamp", start).option("advanceMillisPerBatch", 2000).load().select("timestamp"))
    root, calls, report = job_dir(spark, "test-idle"), [], sw.window_word_report(4, 2)
    q, _ = sw.start_line_word_counts(
        lines, report, root + "/t", root + "/c", stop_words=(), clock=ticks, handler=lambda time, batch, results: calls.append(
            (seconds(time.replace(tzinfo=None)), [(seconds(r[0]), *r[1:]) for r in results["window_words"].collect()])))
    for _ in range(600):
        if len(calls) >= 4 or not q.isActive:
            break
        time.sleep(0.1)
    q.stop()
    assert calls[:4] == [(2, [(2, "a", 1)]), (4, [(4, "a", 1)]), (6, [(6, "a", 0)]), (8, [])]


def test_trending_words_rise_most(spark, tmp_path):
    stream = line_stream(spark, str(tmp_path / "lines"), [[("a a b", 0)], [("b b b c", 2), ("A", 3)], [("c d c d e", 5)], [("x", 11)]])
    calls = handed_on(spark, stream, sw.trending_word_report(4, 2, 2))
    rows = [row for _, rows in calls for row in rows]
    assert rows == [(2, 1, "a", 2, 0), (2, 2, "b", 1, 0), (4, 1, "b", 4, 0), (4, 2, "a", 3, 0), (6, 1, "c", 3, 0),
                    (6, 2, "b", 3, 1), (8, 1, "d", 2, 0), (8, 2, "c", 2, 1), (12, 1, "x", 1, 0), (14, 1, "x", 1, 0)]


def test_copies_are_known_by_ranges_of_offsets(spark):
    draw = random.Random(8)
    seen, known = SeenMessages(spark, job_dir(spark, "test-seen")), set()
    schema = "topic string, partition_id int, msg_offset bigint, line_index int"
    for batch in range(5):
        keys = [(draw.choice("ab"), draw.randrange(2), draw.randrange(batch * 20, 60 + batch * 40) + 1048550) for _ in range(150)]
        rows = spark.createDataFrame([(*k, i) for k in keys for i in (0, 1)] + [(None, None, batch, None)], schema)
        for _ in range(2 if batch == 3 else 1):  # a batch that runs again comes to the same result
            new = seen.new_rows(rows, batch, ("line_index",)).persist()
            assert sorted(tuple(r) for r in new.where("topic is not null").collect()) == sorted(
                (*k, i) for k in set(keys) - known for i in (0, 1))
            seen.remember(new, batch)
        known |= set(keys)
    ranges = [tuple(r) for r in seen.memory.latest().collect()]
    assert {(t, p, o) for t, p, first, last in ranges for o in range(first, last + 1)} == known
    assert len(ranges) == sum((t, p, o - 1) not in known for t, p, o in known)


def test_compaction_keeps_every_count_once(spark):
    t = ReportTable(spark, job_dir(spark, "test-compact"), {"r": {"k": "int"}, "other": {"word": "string"}}).create()
    counts = lambda *rows: {"r": spark.createDataFrame(rows, "k int, total_count long"),
                            "other": spark.createDataFrame([("w", 1)], "word string, total_count long")}
    totals = lambda: sorted(tuple(r) for r in t.totals("r").collect())
    t.compact()
    for batch in range(3):
        t.add(counts((1, 5), (batch, 1)), "s", batch)
    t.add(counts((9, 1)), "merged", 0)
    expected, reading = totals(), t.totals("r")
    t.compact()
    assert totals() == sorted(tuple(r) for r in reading.collect()) == expected
    for file in Path(t.path, "stream_id=s", "batch_id=1").rglob("*.parquet"):
        file.write_bytes(b"made unreadable for the test: nobody opens a part that a snapshot replaced")
        Path(file.parent, f".{file.name}.crc").unlink()
    assert totals() == expected
    t.add(counts((1, 5), (2, 1)), "s", 2)
    assert totals() == expected
    t.add(counts((2, 10)), "s", 3)
    t.compact()
    t.compact()
    assert totals() == sorted((k, n + 10 * (k == 2)) for k, n in expected)
    assert t.lookup("other", word="w").first()[1] == 5 and t.totals("r", "merged").collect()[0][0] == 9


def test_late_messages_count_however_the_stream_is_cut(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    expected = {tuple(r) for r in rp.status_counts(topic_logs.message_events(spark, folder)).collect()}
    src, schema = message_files(spark, folder, tmp_path, order=(3, 1, 2))
    root = job_dir(spark, "test-late")
    reports = lr.total_reports(None, ["status"])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    q, _ = lr.start_log_reports(stream, reports, root + "/t", root + "/c", trigger={"availableNow": True})
    run_to_end(q)
    assert {tuple(r) for r in counter_tables(spark, root + "/t", reports)["status_totals"].totals().collect()} == expected


def test_totals_do_not_depend_on_cuts_and_survive_a_failed_batch(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    expected = {tuple(r) for r in rp.status_counts(topic_logs.message_events(spark, folder)).collect()}
    src, schema = message_files(spark, folder, tmp_path)
    root = job_dir(spark, "test-totals")
    reports = lr.total_reports(None, ["status", "minute"])
    failed = {"done": False}

    def fail_once(batch_time, batch_id, results):
        if batch_id == 1 and not failed["done"]:
            failed["done"] = True
            raise RuntimeError("made-up failure for the test")

    def run(handler):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
        q, sid = lr.start_log_reports(stream, reports, root + "/t", root + "/c", handler=handler,
                                      trigger={"availableNow": True})
        return q, sid

    q, sid = run(fail_once)
    with pytest.raises((StreamingQueryException, RuntimeError)):
        run_to_end(q)
    q, sid2 = run(None)
    run_to_end(q)
    assert sid == sid2
    tables = counter_tables(spark, root + "/t", reports)
    assert {tuple(r) for r in tables["status_totals"].totals().collect()} == expected
    minutes = tables["minute_totals"].totals().agg(F.sum("total_count")).first()[0]
    assert minutes == sum(c for _, c in expected)


def test_rewriting_a_batch_counts_it_once(spark):
    t = ReportTable(spark, job_dir(spark, "test-idem"), {"r": {"k": "int"}}).create()
    counts = spark.createDataFrame([(1, 5), (2, 1)], "k int, total_count long")
    t.add({"r": counts}, "s", 0)
    t.add({"r": counts}, "s", 0)
    t.add({"r": counts}, "s", 1)
    assert sorted(tuple(r) for r in t.totals("r").collect()) == [(1, 10), (2, 2)]
    assert [tuple(r) for r in t.lookup("r", k=2).collect()] == [(2, 2)]
    assert t.lookup("r", k=3).count() == 0


def test_stream_reports_equal_batch_reports_over_the_messages(spark, data_root):
    from logtally.operators import geo
    from logtally.plans import stored_logs, topic_streams
    folder = str(data_root / "odd")
    events = topic_logs.message_events(spark, folder)
    located = geo.locate(events, stored_logs.ranges(spark, folder, check=False))
    batch = rp.combined_reports(rp.status_counts(events), rp.minute_counts(events), rp.location_counts(located))
    stream = topic_streams.log_reports_stream(spark, folder)
    assert sorted(map(tuple, stream.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
