"""Brute-force restatements of the library's rules, in plain Python, for comparisons."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Window, functions as F

# Java's \s, \S and . (which excludes the Java line terminators), spelled out for Python.
_WS = r"[ \t\n\x0b\f\r]"
_NWS = r"[^ \t\n\x0b\f\r]"
_DOT = "[^\n\r\u0085  ]"
LINE = re.compile(
    rf'([0-9.]+) ({_NWS}+) ({_NWS}+) \[({_DOT}*)\] "({_NWS}+) (/{_NWS}*) HTTP/{_NWS}+" '
    r'([0-9]{3}) ([0-9]+) "([^"]+)" "([^"]+)"')
TIME = re.compile(r"([0-9]{1,2})/([A-Za-z]+)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) "
                  r"(Z|([+-])([0-9]{2}):?([0-9]{2}))")
MONTHS = {m: i + 1 for i, m in enumerate(
    "jan feb mar apr may jun jul aug sep oct nov dec".split())}
MONTHS.update({m: i + 1 for i, m in enumerate(
    "january february march april may june july august september october november december".split())})


def parse_time(s: str):
    m = TIME.fullmatch(s)
    if not m or m.group(2).lower() not in MONTHS:
        return None
    d, y, hh, mi, ss = (int(m.group(i)) for i in (1, 3, 4, 5, 6))
    try:
        base = dt.datetime(y, MONTHS[m.group(2).lower()], d, hh, mi, ss)
    except ValueError:
        return None
    off = 0
    if m.group(7) != "Z":
        oh, om = int(m.group(9)), int(m.group(10))
        if oh > 23 or om > 59:
            return None
        off = (oh * 3600 + om * 60) * (-1 if m.group(8) == "-" else 1)
    return base - dt.timedelta(seconds=off)


def parse_line(line: str):
    """The ten fields of an accepted line (ts naive UTC), or None."""
    if line is None:
        return None
    m = LINE.fullmatch(line)
    if not m:
        return None
    ts, size = parse_time(m.group(4)), int(m.group(8))
    if ts is None or size >= 2 ** 63:
        return None
    return (m.group(1), m.group(2), m.group(3), ts, m.group(5), m.group(6), int(m.group(7)), size,
            m.group(9), m.group(10))


def java_split(text: str, sep: str) -> list[str]:
    """Java's String.split on a regular expression: trailing empty strings removed."""
    if text == "":
        return [""]
    parts = re.split(sep, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def strip_one(w: str, ch: str) -> str:
    if w.startswith(ch):
        w = w[1:]
    if w.endswith(ch):
        w = w[:-1]
    return w


def words(line: str, stops=("a", "an", "the")) -> list[str]:
    out = []
    for piece in re.split(_WS + "+", line):
        w = strip_one(strip_one(piece, ","), ".").lower()
        if w and w not in stops:
            out.append(w)
    return out


def message_files(spark, folder, tmp_path, order=(1, 2, 3)):
    """The stored messages cut into files by arrival time, written in ``order``."""
    msgs = spark.read.parquet(f"{folder}/log_messages.parquet")
    cut = msgs.withColumn("_p", F.ntile(len(order)).over(Window.orderBy("msg_ts", "msg_offset")))
    src = tmp_path / f"msgs-{uuid.uuid4().hex[:6]}"
    for i in order:
        cut.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(str(src / f"part{i}"))
    return str(src), msgs.schema
