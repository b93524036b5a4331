"""Geolocation ranges and the bucketed range join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtally.operators import geo
from logtally.plans import stored_logs


def blocks(spark, rows):
    return spark.createDataFrame(rows, "network string, place_id long, lat double, lon double, accuracy_km int")


def places(spark):
    # Made-up places: names with spaces, an empty country and a NULL city.
    return spark.createDataFrame([(1, "QA", "Qa", " Town "), (2, "", "", None), (3, None, None, "")],
                                 "place_id long, country_code string, country_name string, city_name string")


def test_ranges_from_networks(spark):
    b = blocks(spark, [("10.1.2.3/16", 1, 1.0, 2.0, 5), ("2001:db8::/48", None, None, None, None),
                       ("300.1.1.1/8", 1, None, None, None), ("1.2.3.4/33", 1, None, None, None),
                       ("1.0.0.0/14", None, None, None, None)])
    got = {r.network: (r.ip_start, r.ip_end, r.country, r.city) for r in geo.geo_ranges(b, places(spark)).collect()}
    assert got == {"10.1.2.3/16": (167837696, 167903231, "QA", " Town "),
                   "1.0.0.0/14": (16777216, 17039359, None, None)}


def test_overlap_fails(spark):
    b = blocks(spark, [("1.0.0.0/14", 1, None, None, None), ("1.2.0.0/16", 1, None, None, None),
                       ("5.0.0.0/24", 1, None, None, None)])
    r = geo.geo_ranges(b, places(spark))
    with pytest.raises(ValueError):
        geo.check_no_overlap(r)
    geo.check_no_overlap(r.where(F.col("network") != "1.2.0.0/16"))


def test_locate_names_defaults_and_drops_unknown(spark):
    b = blocks(spark, [("1.0.0.0/14", 1, 1.5, 2.5, 3), ("9.9.9.0/24", 2, None, None, None),
                       ("8.8.8.0/28", 3, None, None, None), ("7.7.7.0/24", None, None, None, None)])
    r = geo.geo_ranges(b, places(spark))
    ev = spark.createDataFrame([(i,) for i in ["1.3.255.255", "9.9.9.9", "8.8.8.15", "8.8.8.16", "7.7.7.7",
                                               "999.1.1.1", "1.2.3", "01.2.3.4", "2001:db8::1"]], "ip string")
    got = {r.ip: (r.country, r.city, r.lat) for r in geo.locate(ev, r).collect()}
    assert got == {"1.3.255.255": ("QA", " Town ", 1.5), "9.9.9.9": ("US", "<empty>", None),
                   "8.8.8.15": ("US", "<empty>", None), "7.7.7.7": ("US", "<empty>", None),
                   "01.2.3.4": ("QA", " Town ", 1.5)}


def test_locate_plans_a_hash_join_not_a_nested_loop(spark):
    r = geo.geo_ranges(blocks(spark, [("1.0.0.0/14", 1, None, None, None)]), places(spark))
    ev = spark.createDataFrame([("1.2.3.4",)], "ip string")
    plan = geo.locate(ev, r)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and ("HashJoin" in plan or "SortMergeJoin" in plan)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_addresses_in_order_find_the_same_ranges(spark, data_root, how):
    for name in ("sf0.01", "odd"):
        folder = str(data_root / name)
        events, ranges = stored_logs.log_events(spark, folder).select("ip", "ts"), stored_logs.ranges(spark, folder)
        joined, ordered = (Counter(map(tuple, geo.locate(events, ranges, how=how, max_rows=n).collect())) for n in (10 ** 6, 0))
        assert joined == ordered and joined
