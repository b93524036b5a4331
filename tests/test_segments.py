"""Client segments: separate behaviours fall apart, equal ones stay together."""

import math
from collections import defaultdict

from logtally.operators.segments import client_behaviour, client_segments

SCHEMA = "ip string, path string, status_code int"


def made_up_clients():
    """Requests made up for the test: crawlers, scanners, visitors and one-time callers."""
    for i in range(8):
        yield from ((f"crawler{i}", f"/page{n}", 200) for n in range(300 + i))
        yield from ((f"scanner{i}", f"/admin{n}", 404) for n in range(30 + i))
        yield from ((f"visitor{i}", f"/page{n % 3}", 200) for n in range(30 + i))
        yield f"once{i}", "/", 200


def test_segments_separate_behaviours(spark):
    events = spark.createDataFrame(list(made_up_clients()), SCHEMA)
    rows = client_segments(client_behaviour(events), 4).collect()
    kinds = defaultdict(set)
    for r in rows:
        kinds[r["ip"].rstrip("0123456789")].add(r["segment"])
    assert len(rows) == 32 and all(len(s) == 1 for s in kinds.values())
    assert set().union(*kinds.values()) == {0, 1, 2, 3}
    scanner = next(r for r in rows if r["ip"] == "scanner3")
    assert (scanner["hits"], scanner["error_share"], scanner["path_share"]) == (33, 1.0, 1.0)


def test_each_client_is_nearest_to_its_own_segment(spark, data_root):
    from logtally.plans import stored_logs
    rows = stored_logs.client_segments(spark, str(data_root / "sf0.01")).collect()
    features = [(math.log(r["hits"]), r["error_share"], r["path_share"]) for r in rows]
    means = [sum(f) / len(rows) for f in zip(*features)]
    sizes = [math.sqrt(sum((x - m) ** 2 for x in f) / len(rows)) for f, m in zip(zip(*features), means)]
    points = [[(x - m) / s for x, m, s in zip(f, means, sizes)] for f in features]
    groups = defaultdict(list)
    for r, p in zip(rows, points):
        groups[r["segment"]].append(p)
    centres = {s: [sum(c) / len(g) for c in zip(*g)] for s, g in groups.items()}
    assert set(groups) == set(range(5))
    for r, p in zip(rows, points):
        assert math.dist(p, centres[r["segment"]]) <= min(math.dist(p, c) for c in centres.values()) + 0.01
    assert len({(r["hits"], r["error_share"], r["path_share"], r["segment"]) for r in rows}) == len(
        {(r["hits"], r["error_share"], r["path_share"]) for r in rows})


def test_segments_of_few_or_no_clients(spark):
    assert client_segments(client_behaviour(spark.createDataFrame([], SCHEMA))).isEmpty()
    same = spark.createDataFrame([("a", "/", 200), ("b", "/", 200)], SCHEMA)
    assert len({r["segment"] for r in client_segments(client_behaviour(same)).collect()}) == 1
