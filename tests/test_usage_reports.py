"""Visits, message lag and shard load against plain Python over the stored tables."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from logtally.plans import stored_logs, topic_logs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_visits(spark, folder):
    hits = defaultdict(list)
    for e in stored_logs.log_events(spark, folder).collect():
        hits[e.ip].append((e.ts, e.file_name, e.line_no, e.path, e.response_size or 0))
    expected = []
    for ip, events in hits.items():
        visit = []
        for event in sorted(events) + [None]:
            if visit and (event is None or event[0] - visit[-1][0] > timedelta(minutes=30)):
                expected.append((ip, visit[0][0], visit[-1][0], len(visit), sum(e[4] for e in visit),
                                 visit[0][3], visit[-1][3]))
                visit = []
            visit.append(event)
    assert Counter(map(tuple, stored_logs.visitor_sessions(spark, folder).collect())) == Counter(expected)


def test_message_lag(spark, folder):
    lags = defaultdict(list)
    for e in topic_logs.message_events(spark, folder).collect():
        lags[e.topic, e.partition_id].append((e.msg_ts - e.ts) // timedelta(microseconds=1))
    expected = set()
    for key, found in lags.items():
        found.sort()
        ranks = [-(-len(found) * share // 1000) for share in (500, 900, 990, 999)]
        expected.add((*key, len(found), found[0], *[found[r - 1] for r in ranks], found[-1]))
    assert {tuple(r) for r in topic_logs.message_lag(spark, folder).collect()} == expected


def test_message_copies(spark, folder):
    reads = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/message_reads.parquet").collect():
        reads[r.topic, r.partition_id, r.msg_offset].append(r.read_ts)
    expected = set()
    for topic in {key[0] for key in reads}:
        found = [sorted(times) for key, times in reads.items() if key[0] == topic]
        delays = sorted((t - times[0]) // timedelta(microseconds=1) for times in found for t in times[1:])
        ranks = [-(-len(delays) * share // 1000) for share in (500, 900, 990, 999)]
        expected.add((topic, len(found), len(delays), *[delays[r - 1] if delays else None for r in ranks],
                      delays[-1] if delays else None))
    assert {tuple(r) for r in topic_logs.message_copies(spark, folder).collect()} == expected


def test_shard_load(spark, folder):
    records = {(r.shard_id, r.seq_no): r for r in spark.read.parquet(f"{folder}/shard_records.parquet").collect()}
    shards = defaultdict(list)
    for r in records.values():
        shards[r.shard_id].append(r)
    expected = set()
    for shard, found in shards.items():
        seconds, sizes, keys = Counter(), Counter(), defaultdict(lambda: [0, 0])
        for r in found:
            second = r.arrival_ts.replace(microsecond=0)
            seconds[second] += 1
            sizes[second] += len(r.data)
            keys[r.partition_key][0] += 1
            keys[r.partition_key][1] += len(r.data)
        hot = min(keys, key=lambda k: (-keys[k][1], k))
        expected.add((shard, len(found), sum(sizes.values()), max(seconds.values()), max(sizes.values()), hot, *keys[hot]))
    assert {tuple(r) for r in topic_logs.shard_load(spark, folder).collect()} == expected
