"""Parsing access-log lines: the accepted format, the rejects, and the typed fields."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtally.operators import events as ev
from logtally.plans import stored_logs
from tests.helpers import parse_line

VALID = ('95.22.50.11 - - [09/Sep/2013:16:36:44 -0700] "GET /test.php HTTP/1.1" 200 1832 "-" '
         '"Mozilla/5.0 (X11; Linux x86_64; rv:6.0a1) Gecko/20110421 Firefox/6.0a1"')


def parse(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    got = {r.line_no: r for r in ev.log_events(df, keep=("line_no",)).collect()}
    return [got.get(i) for i in range(len(lines))]


def test_valid_line_parses_to_ten_fields(spark):
    (e,) = parse(spark, [VALID])
    assert (e.ip, e.client_identity, e.user_id) == ("95.22.50.11", "-", "-")
    assert e.ts == dt.datetime(2013, 9, 9, 23, 36, 44)
    assert (e.method, e.path, e.status_code, e.response_size) == ("GET", "/test.php", 200, 1832)
    assert e.referrer == "-"
    assert e.user_agent == "Mozilla/5.0 (X11; Linux x86_64; rv:6.0a1) Gecko/20110421 Firefox/6.0a1"


def test_line_without_its_first_three_fields_is_rejected(spark):
    assert parse(spark, [VALID[VALID.index("["):]]) == [None]


@pytest.mark.parametrize("line", [
    VALID.replace(" 1832 ", " - "),                        # size '-'
    VALID.replace("95.22.50.11", "2001:db8::1"),           # IPv6
    VALID.replace("95.22.50.11", "host.example"),          # host name
    VALID.replace('"-" "Mozilla', '"" "Mozilla'),          # empty referrer
    VALID.replace("/test.php", "http://a.example/test.php"),  # absolute URL
    VALID[:VALID.index(' "-" ')],                          # no referrer and agent
    VALID + " extra",                                      # an extra field
    VALID + "\r",                                          # trailing carriage return
    "\ufeff" + VALID,                                    # byte-order mark
    VALID.replace("09/Sep/2013", "31/Feb/2013"),           # not a real date
    VALID.replace("09/Sep/2013", "29/Feb/2013"),
    VALID.replace("16:36:44", "24:36:44"),                 # hour 24
    VALID.replace("16:36:44", "16:36:60"),
    VALID.replace(" 1832 ", " 9223372036854775808 "),      # size beyond 64 bits
    VALID.replace("GET /test.php", "GET  /test.php"),      # double space
    VALID.replace('"Mozilla/5.0', '"Moz\\"illa/5.0'),      # quote inside the agent
    "",
])
def test_rejected_lines(spark, line):
    assert parse(spark, [line]) == [None]


@pytest.mark.parametrize("variant,expected", [
    ("9/Sep/2013:16:36:44 -0700", dt.datetime(2013, 9, 9, 23, 36, 44)),      # one-digit day
    ("09/September/2013:16:36:44 -0700", dt.datetime(2013, 9, 9, 23, 36, 44)),
    ("09/Sep/2013:16:36:44 -07:00", dt.datetime(2013, 9, 9, 23, 36, 44)),
    ("09/Sep/2013:16:36:44 Z", dt.datetime(2013, 9, 9, 16, 36, 44)),
    ("09/sep/2013:16:36:44 +0530", dt.datetime(2013, 9, 9, 11, 6, 44)),
    ("29/Feb/2024:00:00:00 +0000", dt.datetime(2024, 2, 29)),
    ("01/Jan/1960:00:00:00 +0100", dt.datetime(1959, 12, 31, 23, 0)),
])
def test_accepted_time_forms(spark, variant, expected):
    (e,) = parse(spark, [VALID.replace("09/Sep/2013:16:36:44 -0700", variant)])
    assert e is not None and e.ts == expected


def test_size_beyond_32_bits_and_odd_address_are_kept(spark):
    (e,) = parse(spark, [VALID.replace(" 1832 ", " 2147483648 ").replace("95.22.50.11", "999.1.1.1")])
    assert (e.response_size, e.ip) == (2147483648, "999.1.1.1")


def test_every_stored_line_is_event_or_reject_and_matches_brute_force(spark, data_root):
    for sf in ("sf0.001", "odd"):
        folder = str(data_root / sf)
        lines = spark.read.parquet(f"{folder}/log_files.parquet").collect()
        expected = {(r.file_name, r.line_no): parse_line(r.value) for r in lines}
        events = stored_logs.log_events(spark, folder).collect()
        rejects = stored_logs.log_rejects(spark, folder).collect()
        got = {(e.file_name, e.line_no): (e.ip, e.client_identity, e.user_id, e.ts, e.method, e.path,
                                          e.status_code, e.response_size, e.referrer, e.user_agent)
               for e in events}
        assert len(events) + len(rejects) == len(lines)
        assert got == {k: v for k, v in expected.items() if v is not None}
        assert {(r.file_name, r.line_no) for r in rejects} == {k for k, v in expected.items() if v is None}


def test_parsing_runs_each_pattern_once_per_line(spark):
    df = spark.createDataFrame([(VALID,)], "value string")
    plan = ev.log_events(df, keep=()).where(F.col("status_code") == 200)._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("regexp_replace") <= 3
