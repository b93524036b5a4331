"""Topic messages: one per coordinate, decoded, split into lines and parsed."""

from collections import Counter

from pyspark.sql import functions as F

from logtally.plans import topic_logs
from tests.helpers import parse_line


def brute_lines(rows):
    """(coordinates, line_index, line) of every line of every distinct message."""
    seen, out = set(), []
    for r in rows:
        key = (r.topic, r.partition_id, r.msg_offset)
        if key in seen or r.value is None:
            seen.add(key)
            continue
        seen.add(key)
        text = bytes(r.value).decode("utf-8", "replace")
        pieces = [""] if text == "" else text.split("\n")
        while text != "" and pieces and pieces[-1] == "":
            pieces.pop()
        out += [(key, i, p, r.msg_ts) for i, p in enumerate(pieces)]
    return out


def test_message_events_and_rejects_match_brute_force(spark, data_root):
    for sf in ("sf0.001", "odd"):
        folder = str(data_root / sf)
        lines = brute_lines(spark.read.parquet(f"{folder}/log_messages.parquet").collect())
        events = topic_logs.message_events(spark, folder).collect()
        rejects = topic_logs.message_rejects(spark, folder).collect()
        want_events = {(k, i): parse_line(p) for k, i, p, _ in lines}
        got = {((e.topic, e.partition_id, e.msg_offset), e.line_index):
               (e.ip, e.client_identity, e.user_id, e.ts, e.method, e.path, e.status_code,
                e.response_size, e.referrer, e.user_agent) for e in events}
        assert got == {k: v for k, v in want_events.items() if v is not None}
        got_rejects = {((r.topic, r.partition_id, r.msg_offset), r.line_index): r.line for r in rejects}
        assert got_rejects == {(k, i): p for k, i, p, _ in lines if parse_line(p) is None}
        # Law: per message, events and rejects together number its lines 0, 1, ... with no gap.
        per_msg = Counter(k for k, _ in list(got) + list(got_rejects))
        top = {}
        for k, i in list(got) + list(got_rejects):
            top[k] = max(top.get(k, -1), i)
        assert all(top[k] + 1 == n for k, n in per_msg.items())


def test_duplicate_delivery_counts(spark):
    # Made-up messages: one read twice, one retried at a new offset, one NULL value.
    rows = [("t", 0, 1, "k", b"x", 1), ("t", 0, 1, "k", b"x", 1), ("t", 0, 2, "k", b"x", 2),
            ("t", 0, 3, None, None, 3), ("t", 1, 4, None, b"x", 4), ("u", 0, 1, None, b"", 1)]
    df = spark.createDataFrame(rows, "topic string, partition_id int, msg_offset long, msg_key string, "
                                     "value binary, ts long").withColumn("msg_ts", F.timestamp_seconds("ts"))
    got = {tuple(r) for r in topic_logs.duplicate_delivery(df).collect()}
    assert got == {("t", 5, 4, 1, 1), ("u", 1, 1, 0, 0)}
