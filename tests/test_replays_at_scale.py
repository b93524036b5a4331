"""Replays whose work must stay small for each file, task and window. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from logtally.operators import clients as cl, events as ev, geo, reports as rp
from logtally.operators.words import Slices, in_windows, window_counts
from logtally.plans.clients import live_client_counts
from logtally.session import job_dir
from logtally.sources.tables import stream_in_parts
from logtally.streaming.handover import Handover
from logtally.streaming.ingest import EVENT_SCHEMA, REJECT_SCHEMA, read_ingested, start_event_ingest
from logtally.streaming.runner import run_to_end
from logtally.streaming.seen import SeenMessages

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def test_rows_per_report_count_like_the_joint_reports(spark):
    events = spark.createDataFrame([("1.0.0.1", T0, 200), ("1.0.0.1", T0, 404), ("9.9.9.9", T0, 200), ("host", T0, 200)],
                                   "ip string, ts timestamp, status_code int")
    ranges = spark.createDataFrame([(16777216, 16777471, "DE", "")],
                                   "ip_start long, ip_end long, country string, city string").selectExpr(
                                       "*", "0d as lat", "0d as lon")
    located = geo.locate(events, ranges, how="left").persist()
    by_rows = rp.count_report_rows(rp.report_rows(located))
    assert sorted(map(str, by_rows.collect())) == sorted(map(str, rp.report_counts(located).collect()))


def test_parts_of_a_replayed_table_are_several_files_and_come_in_order(spark):
    rows = spark.range(400).select("id", F.timestamp_seconds(F.col("id")).alias("at")).repartition(3)
    folder, seen = job_dir(spark, "parts"), []
    stream = stream_in_parts(rows, "at", 4, folder + "/rows", file_rows=25)
    run_to_end(stream.writeStream.option("checkpointLocation", folder + "/checkpoint").trigger(availableNow=True)
               .foreachBatch(lambda batch, _: seen.append((len(batch.inputFiles()) or batch.rdd.getNumPartitions(),
                                                           sorted(r.id for r in batch.collect())))).start())
    assert [i for _, ids in seen for i in ids] == list(range(400)) and len(seen) == 4
    assert spark.read.parquet(folder + "/rows").select(F.input_file_name()).distinct().count() == 16


def test_only_slices_of_open_windows_are_held_back(spark):
    how = Slices.of_window(30, 10)
    handover = Handover(spark, job_dir(spark, "held"), {how.end: "timestamp", "word": "string"}, how)
    ends = [(T0 + dt.timedelta(seconds=10 * i), "w", 1) for i in range(1, 11)]
    counts = spark.createDataFrame(ends, "slice_end timestamp, word string, total_count long")
    arrived = int((T0 - dt.datetime(1970, 1, 1)).total_seconds() + 95) * 1_000_000
    _, windows = handover.add(counts, arrived, 0)
    assert [r.total_count for r in windows.collect()] == [1, 2] + [3] * 7
    held = handover.memory.latest().where("word is not null")
    assert sorted(r.slice_end for r in held.collect()) == [end for end, _, _ in ends[6:]]


def test_windows_are_merged_without_holding_all_of_them(spark):
    how = Slices.of_window(30, 10)
    # Stored twice, back after a gap, back just as it leaves the window, and a NULL key.
    ends = [("w", 1, 2), ("w", 1, 3), ("w", 2, 1), ("w", 9, 4), ("v", 1, 1), ("v", 4, 1), (None, 1, 5), (None, 3, 1)]
    slices = spark.createDataFrame([(key, T0 + dt.timedelta(seconds=10 * i), n) for key, i, n in ends],
                                   "word string, slice_end timestamp, n long").repartition(3)
    for departed in (False, True):
        merged = window_counts(slices, ["word"], how, "n", departed)
        grouped = in_windows(slices, how, departed).groupBy("window_end", "word").agg(
            F.expr("cast(sum(if(left, 0, n)) as bigint)" if departed else "sum(n)").alias("n"))
        assert sorted(map(str, merged.collect())) == sorted(map(str, grouped.collect()))
        assert "Aggregate" not in merged._jdf.queryExecution().executedPlan().toString()


def test_copies_are_left_out_without_moving_texts(spark):
    rows = spark.createDataFrame([("t", 0, 1, "a"), ("t", 0, 2, "b"), ("t", 0, 1, "a"), (None, None, 7, None), (None, None, 7, None)],
                                 "topic string, partition_id int, msg_offset long, value string").repartition(3).persist()
    new = SeenMessages(spark, job_dir(spark, "copies")).new_rows(rows, 0)
    assert sorted((r.msg_offset, r.value) for r in new.collect()) == [(1, "a"), (2, "b"), (7, None)]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(topic" not in plan


def test_an_address_is_folded_across_chunks_of_rows(spark):
    rule = cl.Expiry.of(5, 60)
    rows = [(ip, 5_000_000 * i, 2, 5_000_000 * i) for ip in ("a", "b") for i in (1, 2, 3, 40)]
    batches = spark.createDataFrame(rows, "ip string, batch_us long, h long, m_us long").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        final = {r.ip: (r.hits, r.touched_us) for r in cl.final_states(batches, rule).collect()}
        changes = cl.state_changes(batches, rule).groupBy().sum("d_ips", "d_hits").first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert final == {"a": (2, 200_000_000), "b": (2, 200_000_000)} and tuple(changes) == (0, 0)


def test_live_counts_read_the_messages_once(spark, data_root):
    counts = live_client_counts(spark, str(data_root / "sf0.001"))
    assert not [f for f in counts.inputFiles() if "log_messages" in f]


def test_ingest_parses_each_message_once(spark, monkeypatch):
    # Made-up log lines.
    good = b'1.0.0.1 - - [02/Mar/2026:09:00:00 +0000] "GET / HTTP/1.1" 200 5 "-" "test"'
    files = [[(1, good), (1, good), (2, b"bad"), (3, None), (4, good)], [(1, good), (3, None), (5, good + b"\n" + good)]]
    root, schema, parsed, parse = job_dir(spark, "ingest"), "topic string, partition_id int, msg_offset long, value binary, msg_ts timestamp", [], ev.parse_lines
    for i, rows in enumerate(files):
        spark.createDataFrame([("t", 0, n, value, T0) for n, value in rows], schema).coalesce(1).write.parquet(f"{root}/in/part{i}")
    monkeypatch.setattr(ev, "parse_lines", lambda lines, col: parsed.append(lines.isStreaming or lines.count()) or parse(lines, col))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(root + "/in/*")
    run_to_end(start_event_ingest(stream, root + "/events", root + "/bad", root + "/checkpoint", {"availableNow": True}, spread_to=2)[0])
    found = [sorted((r.msg_offset, r.line_index) for r in read_ingested(spark, root + table, of).collect())
             for table, of in (("/events", EVENT_SCHEMA), ("/bad", REJECT_SCHEMA))]
    assert found == [[(1, 0), (4, 0), (5, 0), (5, 1)], [(2, 0)]]
    assert parsed == [4, 2]
