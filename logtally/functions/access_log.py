"""Recognising and taking apart Apache combined-format access-log lines.

The whole line must be: address, identity, user, ``[time]``, ``"method path HTTP/version"``,
status, size, ``"referrer"``, ``"agent"``, separated by single spaces, with nothing before or
after (not even a carriage return or a byte-order mark). The time must then be a real
instant and the size must fit a signed 64-bit integer; anything else is a rejected line.

The line is matched once: a single ``regexp_replace`` rewrites an accepted line into its
groups laid out so that plain string functions can cut them apart, instead of running
the pattern once per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Apache combined log format, as the log reports accept it (groups: address, identity,
# user, time, method, path, status, size, referrer, agent; the HTTP version is not kept).
COMBINED_LOG_PATTERN = (r'([\d.]+) (\S+) (\S+) \[(.*)\] "([^\s]+) (/[^\s]*) HTTP/[^\s]+" '
                        r'(\d{3}) (\d+) "([^"]+)" "([^"]+)"')

# The same pattern anchored to the whole line. \z, not $, so that a trailing carriage
# return or other line terminator is not accepted.
ANCHORED_LOG_PATTERN = r"\A" + COMBINED_LOG_PATTERN + r"\z"

# Month names accepted in the time field, abbreviated and in full, matched case-insensitively.
MONTH_NUMBERS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6, "july": 7,
    "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
}

# Time field: day (one or two digits)/month name/year:HH:mm:ss, a space, then +hhmm, +hh:mm or Z.
LOG_TIME_PATTERN = r"\A(\d{1,2})/([A-Za-z]+)/(\d{4}):(\d{2}):(\d{2}):(\d{2}) (Z|([+-])(\d{2}):?(\d{2}))\z"

# An accepted line is rewritten to: referrer " agent " status size address identity user
# method path time. Referrer and agent hold no quote; the next seven fields hold no white
# space; the time comes last and may hold spaces. A rejected line matches the fallback
# alternative instead, whose groups are all empty, so its rewrite starts with a quote.
_REWRITE = '$9"$10"$7 $8 $1 $2 $3 $5 $6 $4'
_MATCH_OR_ALL = ANCHORED_LOG_PATTERN + r"|\A(?s:.*)\z"

EVENT_FIELDS = ("ip", "client_identity", "user_id", "ts", "method", "path",
                "status_code", "response_size", "referrer", "user_agent")


# The time is rewritten the same way, to its ten groups separated by spaces.
_TIME_REWRITE = "$1 $2 $3 $4 $5 $6 $7 $8 $9 $10"
_TIME_OR_ALL = LOG_TIME_PATTERN + r"|\A(?s:.*)\z"


def log_time_parts(text: Column) -> Column:
    """The groups of the time field as an array of ten strings (all empty when it does not
    match): day, month, year, hour, minute, second, zone, sign, zone hours, zone minutes."""
    return F.split(F.regexp_replace(text, _TIME_OR_ALL, _TIME_REWRITE), " ", -1)


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
             .when(month.isin(4, 6, 9, 11), F.lit(30)).otherwise(F.lit(31)))


def log_time_numbers(parts: Column) -> Column:
    """The time field's numbers from ``log_time_parts``: day, month, year, hour, minute,
    second, and the zone offset in seconds (NULL when the offset is out of range)."""
    def part(i: int) -> Column:
        return F.get(parts, i)

    months = F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    zulu = part(6) == "Z"
    sign = F.when(part(7) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h, off_m = part(8).try_cast("int"), part(9).try_cast("int")
    offset = F.when(zulu, F.lit(0)).when((off_h < 24) & (off_m < 60), sign * (off_h * 3600 + off_m * 60))
    return F.struct(
        part(0).try_cast("int").alias("d"), F.try_element_at(months, F.lower(part(1))).alias("m"),
        part(2).try_cast("int").alias("y"), part(3).try_cast("int").alias("hh"),
        part(4).try_cast("int").alias("mi"), part(5).try_cast("int").alias("ss"), offset.alias("off"))


def instant_from_numbers(nums: Column) -> Column:
    """The instant of ``log_time_numbers``, or NULL when the date or time is not real.
    Epoch arithmetic, independent of the session time zone."""
    n = {k: nums.getField(k) for k in ("d", "m", "y", "hh", "mi", "ss", "off")}
    valid = (n["y"].isNotNull() & n["m"].isNotNull() & n["off"].isNotNull()
             & (n["d"] >= 1) & (n["d"] <= _days_in_month(n["y"], n["m"]))
             & (n["hh"] < 24) & (n["mi"] < 60) & (n["ss"] < 60))
    days = F.unix_date(F.make_date(n["y"], n["m"], n["d"])).cast("bigint")
    seconds = days * 86400 + n["hh"] * 3600 + n["mi"] * 60 + n["ss"] - n["off"]
    return F.when(valid, F.timestamp_seconds(seconds))


def parse_log_time(text: Column) -> Column:
    """A log time (without brackets) to a TIMESTAMP, or NULL. For a single column; on a
    table, ``with_parsed_log`` stages the same work so each step runs once."""
    return instant_from_numbers(log_time_numbers(log_time_parts(text)))


def with_parsed_log(df: DataFrame, line_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the struct of the ten event fields of ``line_col``, NULL when the
    line is rejected.

    The work is staged in a few projections so that each regular expression runs once
    per line (Catalyst keeps projections apart when merging them would repeat an
    expensive expression), and the plan stays small enough for whole-stage code
    generation.
    """
    base = [F.col(c) for c in df.columns]
    r, p, tp, n, ts = "__log_rewrite", "__log_parts", "__log_time_parts", "__log_time", "__log_ts"
    staged = df.select(*base, F.regexp_replace(F.col(line_col), _MATCH_OR_ALL, _REWRITE).alias(r))
    # Referrer and agent are the first two quote-separated pieces of the rewrite.
    referrer = F.substring_index(F.col(r), '"', 1)
    agent = F.substring_index(F.substring_index(F.col(r), '"', 2), '"', -1)
    rest = F.col(r).substr(F.length(referrer) + F.length(agent) + 3, F.lit(1 << 30))
    matched = F.col(line_col).isNotNull() & ~F.col(r).startswith('"')
    fields = F.concat(F.array(referrer, agent), F.split(rest, " ", 8))
    staged = staged.select(*base, F.when(matched, fields).alias(p))
    staged = staged.select(*base, p, log_time_parts(F.get(F.col(p), 9)).alias(tp))
    staged = staged.select(*base, p, log_time_numbers(F.col(tp)).alias(n))
    staged = staged.select(*base, p, instant_from_numbers(F.col(n)).alias(ts))

    def at(i: int) -> Column:
        return F.get(F.col(p), i)

    size = at(3).try_cast("bigint")
    event = F.struct(
        at(4).alias("ip"), at(5).alias("client_identity"), at(6).alias("user_id"),
        F.col(ts).alias("ts"), at(7).alias("method"), at(8).alias("path"),
        at(2).try_cast("int").alias("status_code"), size.alias("response_size"),
        at(0).alias("referrer"), at(1).alias("user_agent"))
    parsed = F.when(F.col(p).isNotNull() & F.col(ts).isNotNull() & size.isNotNull(), event)
    return staged.select(*base, parsed.alias(out_col))
