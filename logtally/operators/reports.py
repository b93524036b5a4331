"""Access-log reports: hits per status, minute and location, per client, and their mixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from logtally.functions.timekeys import epoch_minute
from logtally.operators.messages import MESSAGE_KEY

REPORT_COLUMNS = ("report", "status_code", "epoch_minute", "country", "city", "total_count")
REPORT_TYPES = {"report": "string", "status_code": "int", "epoch_minute": "bigint",
                "country": "string", "city": "string", "total_count": "bigint"}


def with_minute(events: DataFrame, ts_col: str = "ts") -> DataFrame:
    return events.withColumn("epoch_minute", epoch_minute(F.col(ts_col)))


def status_counts(events: DataFrame) -> DataFrame:
    """Hits per HTTP status: ``status_code, total_count``."""
    return events.groupBy("status_code").agg(F.count(F.lit(1)).alias("total_count"))


def minute_counts(events: DataFrame) -> DataFrame:
    """Hits per event minute (minutes without hits are absent): ``epoch_minute, total_count``."""
    return (with_minute(events).groupBy("epoch_minute")
            .agg(F.count(F.lit(1)).alias("total_count")))


def location_counts(located: DataFrame) -> DataFrame:
    """Hits, not distinct visitors, per located (country, city)."""
    return located.groupBy("country", "city").agg(F.count(F.lit(1)).alias("total_count"))


def as_report(counts: DataFrame, name: str) -> DataFrame:
    """Put one report in the shared layout, the columns it does not use NULL."""
    cols = []
    for c in REPORT_COLUMNS:
        if c == "report":
            cols.append(F.lit(name).alias(c))
        elif c in counts.columns:
            cols.append(F.col(c).cast(REPORT_TYPES[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(REPORT_TYPES[c]).alias(c))
    return counts.select(*cols)


def combined_reports(status: DataFrame, minute: DataFrame, location: DataFrame) -> DataFrame:
    """The three reports in one table told apart by ``report``: status, minute, location."""
    return (as_report(status, "status").unionByName(as_report(minute, "minute"))
            .unionByName(as_report(location, "location")))


# grouping_id() of each report in ``report_counts``: a bit is set for every column of
# (status_code, epoch_minute, country, city) that the report does not group by.
_REPORT_OF_GROUPING = {7: "status", 11: "minute", 12: "location"}


def report_counts(located_left: DataFrame, ts_col: str = "ts") -> DataFrame:
    """The status, minute and location reports in one aggregation, in the combined layout.

    Takes events located with ``geo.locate(..., how="left")`` so every event is present
    once; grouping sets count per status, per minute and per (country, city) with one
    shuffle, and the location rows of events that were not located are dropped."""
    e = with_minute(located_left, ts_col)
    g = (e.groupingSets([["status_code"], ["epoch_minute"], ["country", "city"]],
                        "status_code", "epoch_minute", "country", "city")
         .agg(F.count(F.lit(1)).alias("total_count"), F.grouping_id().alias("_gid")))
    report = F.create_map(*[x for k, v in _REPORT_OF_GROUPING.items() for x in (F.lit(k), F.lit(v))])[F.col("_gid")]
    out = g.select(report.alias("report"), *[F.col(c) for c in REPORT_COLUMNS[1:]])
    return out.where((F.col("report") != "location") | F.col("country").isNotNull()) \
        .select(*[F.col(c).cast(REPORT_TYPES[c]).alias(c) for c in REPORT_COLUMNS])


def report_rows(located_left: DataFrame, keep: Sequence[str] = (), ts_col: str = "ts") -> DataFrame:
    """Each event once per report that counts it: ``keep`` columns, ``report`` and the report's keys.

    Takes the same events as ``report_counts``; ``count_report_rows`` gives the same counts. A stream
    makes these rows in its own plan, so that only a small count is left to plan for each batch."""
    def row(name: str, *keys: str) -> Column:
        return F.struct(F.lit(name).alias("report"), *[
            (F.col(c) if c in keys else F.lit(None)).cast(REPORT_TYPES[c]).alias(c) for c in REPORT_COLUMNS[1:-1]])
    always = [row("status", "status_code"), row("minute", "epoch_minute")]
    found = F.when(F.col("country").isNotNull(), F.array(*always, row("location", "country", "city"))).otherwise(F.array(*always))
    return with_minute(located_left, ts_col).select(*keep, F.inline(found))


def count_report_rows(rows: DataFrame) -> DataFrame:
    """The reports of ``report_rows`` in the combined layout."""
    return rows.groupBy(*REPORT_COLUMNS[:-1]).agg(F.count(F.lit(1)).alias("total_count"))


def client_activity(events: DataFrame) -> DataFrame:
    """Hits and latest event time per client address text."""
    return events.groupBy("ip").agg(F.max("ts").alias("last_seen"),
                                    F.count(F.lit(1)).alias("hits")).select("ip", "last_seen", "hits")


def status_minute_counts(events: DataFrame) -> DataFrame:
    """Hits per (event minute, status)."""
    return (with_minute(events).groupBy("epoch_minute", "status_code")
            .agg(F.count(F.lit(1)).alias("hits")))


def distinct_clients_per_minute(events: DataFrame) -> DataFrame:
    """Hits and exact distinct client addresses per event minute.

    Counted from per-(minute, ip) partial counts, so a hot address is collapsed map-side
    before any shuffle."""
    per_ip = with_minute(events).groupBy("epoch_minute", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("epoch_minute").agg(F.sum("n").cast("bigint").alias("hits"),
                                              F.count(F.lit(1)).alias("clients"))


def first_seen_clients_per_minute(events: DataFrame) -> DataFrame:
    """Number of addresses whose earliest event falls in each minute."""
    first = events.groupBy("ip").agg(F.min("ts").alias("first_ts"))
    return (first.groupBy(epoch_minute(F.col("first_ts")).alias("epoch_minute"))
            .agg(F.count(F.lit(1)).alias("new_clients")))


def location_minute_counts(located: DataFrame) -> DataFrame:
    """Located hits per (country, city, event minute)."""
    return (with_minute(located).groupBy("country", "city", "epoch_minute")
            .agg(F.count(F.lit(1)).alias("hits")))


def top_ranked(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` 1, 2, …

    Spark takes the top ``n`` of every partition and merges them, so only ``n`` rows per
    partition move; the rank is numbered over those ``n`` rows alone."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_clients(events: DataFrame, n: int = 10) -> DataFrame:
    hits = events.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    return top_ranked(hits, n, [F.desc("hits"), F.asc("ip")]).select("rank", "ip", "hits")


def top_locations(located: DataFrame, n: int = 10) -> DataFrame:
    hits = located.groupBy("country", "city").agg(F.count(F.lit(1)).alias("hits"))
    return top_ranked(hits, n, [F.desc("hits"), F.asc("country"), F.asc("city")]) \
        .select("rank", "country", "city", "hits")


def file_quality(parsed: DataFrame, event_col: str = "_event") -> DataFrame:
    """Per file: lines, accepted, rejected and the time range of the accepted events."""
    ok = F.col(event_col).isNotNull()
    return (parsed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(ok, 1)).alias("accepted"),
                 F.min(F.col(f"{event_col}.ts")).alias("first_ts"),
                 F.max(F.col(f"{event_col}.ts")).alias("last_ts"))
            .select("file_name", "lines", "accepted",
                    (F.col("lines") - F.col("accepted")).alias("rejected"), "first_ts", "last_ts"))


def unlocated_addresses(located_left: DataFrame) -> DataFrame:
    """Addresses whose events cannot be located, with the reason and their hits.

    Takes the output of ``geo.locate(..., how="left")``: ``not_ipv4`` when the text is not
    a valid dotted quad, ``no_block`` when it is but no range covers it."""
    missing = located_left.where(~F.col("located"))
    reason = F.when(F.col("ip_number").isNull(), F.lit("not_ipv4")).otherwise(F.lit("no_block"))
    return (missing.groupBy("ip", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("hits")))


def minute_settling(message_events: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per event minute: hits, first and last arrival, and hits arriving late.

    An event is late when its message arrived ``late_after_seconds`` or more after the
    end of its minute."""
    m = with_minute(message_events)
    minute_end_us = (F.col("epoch_minute") + 1) * F.lit(60_000_000)
    late = (F.unix_micros("msg_ts") - minute_end_us) >= F.lit(late_after_seconds * 1_000_000)
    return (m.groupBy("epoch_minute")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.min("msg_ts").alias("first_arrival"), F.max("msg_ts").alias("last_arrival"),
                 F.count(F.when(late, 1)).alias("late_hits")))


# Relative standard deviation of the distinct-address estimates: 2% keeps about 99% of
# estimates within 5% of the truth and all within 15%, with a quarter of the sketch
# memory of 1%.
DISTINCT_RSD = 0.02


def approx_distinct_per_minute(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact hits and a HyperLogLog++ estimate of distinct addresses per event minute."""
    return (with_minute(events).groupBy("epoch_minute")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.approx_count_distinct("ip", rsd).alias("clients_est")))


def approx_visitors_per_location(located: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact hits and a HyperLogLog++ estimate of distinct addresses per location."""
    return (located.groupBy("country", "city")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.approx_count_distinct("ip", rsd).alias("visitors_est")))


def error_rates_per_minute(events: DataFrame) -> DataFrame:
    """Per event minute: hits, client errors (4xx), server errors (5xx) and the share of
    hits that are errors, for spotting error bursts."""
    code = F.col("status_code")
    return (with_minute(events).groupBy("epoch_minute")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count(F.when((code >= 400) & (code < 500), 1)).alias("client_errors"),
                 F.count(F.when((code >= 500) & (code < 600), 1)).alias("server_errors"))
            .withColumn("error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("hits")))


def visitor_sessions(events: DataFrame, idle_seconds: int) -> DataFrame:
    """Visits of each ``ip``: start, end, hits, bytes, and the paths of the first and last hit.

    A visit ends when no hit follows within ``idle_seconds``. Hits of one instant are ordered
    by file name and line. They are reduced per address and instant before an address's
    history is ordered, so a crawler's history is bounded by the time span, not its hits.
    """
    place = F.struct("file_name", "line_no", "path")
    moments = events.groupBy("ip", "ts").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(F.col("response_size").cast("decimal(28,0)")).alias("bytes"),
        F.min(place)["path"].alias("entry_path"), F.max(place)["path"].alias("exit_path"))
    history = Window.partitionBy("ip").orderBy("ts")
    idle = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(history))
    visits = (moments.withColumn("opens", F.coalesce((idle > idle_seconds * 1_000_000).cast("int"), F.lit(0)))
              .withColumn("visit", F.sum("opens").over(history)))
    return (visits.groupBy("ip", "visit")
            .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), F.sum("hits").alias("hits"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("decimal(38,0)").alias("bytes"),
                 F.min_by("entry_path", "ts").alias("entry_path"), F.max_by("exit_path", "ts").alias("exit_path"))
            .drop("visit"))


#: Shares of the rows, per thousand, whose largest value is reported.
SHARES = {"p50": 500, "p90": 900, "p99": 990, "p999": 999}


def exact_quantiles(values: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per ``key``: the number of rows ``n``, the ``least`` and ``most`` of ``value`` (microseconds) and its
    quantiles p50 to p999, each the smallest value that so many rows do not exceed.

    Values are first counted by whole second, which tells the second each quantile lies in;
    only those seconds are then counted by microsecond. No key's values are gathered.
    """
    values = values.withColumn("second", F.floor(F.col("value") / 1_000_000))
    seconds = values.groupBy(*key, "second").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("least"),
                                                 F.max("value").alias("most"))
    totals = seconds.groupBy(*key).agg(F.sum("n").alias("total"), F.min("least").alias("least"), F.max("most").alias("most"))
    by_second = Window.partitionBy(*key).orderBy("second")
    shares = F.explode(F.create_map(*[F.lit(x) for pair in SHARES.items() for x in pair])).alias("name", "share")
    wanted = (seconds.withColumn("upto", F.sum("n").over(by_second)).join(totals.select(*key, "total"), [*key])
              .select("*", shares).withColumn("need", F.expr("(total * share + 999) div 1000"))
              .where((F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("n") < F.col("need")))
              .select(*key, "second", "name", (F.col("need") - F.col("upto") + F.col("n")).alias("rank")))
    within = Window.partitionBy(*key, "second").orderBy("value")
    fine = (values.join(wanted.select(*key, "second").distinct(), [*key, "second"], "left_semi")
            .groupBy(*key, "second", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("upto", F.sum("n").over(within)))
    found = (fine.join(wanted, [*key, "second"])
             .where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
             .groupBy(*key).agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in SHARES]))
    return totals.join(found, [*key]).select(*key, F.col("total").alias("n"), "least", *SHARES, "most")


def message_lag(events: DataFrame) -> DataFrame:
    """Exact quantiles of ``msg_ts - ts`` in microseconds per topic and partition."""
    key = ["topic", "partition_id"]
    lags = events.select(*key, (F.unix_micros("msg_ts") - F.unix_micros("ts")).alias("value"))
    return exact_quantiles(lags, key).select(*key, F.col("n").alias("events"), F.col("least").alias("min_lag_us"),
                                             *[F.col(n).alias(f"{n}_lag_us") for n in SHARES], F.col("most").alias("max_lag_us"))


def read_delays(reads: DataFrame) -> DataFrame:
    """For every read of a message (``read_ts``), how long after the message's first read it came,
    in microseconds, and whether it is a copy: any read but one of the earliest."""
    order = Window.partitionBy(*MESSAGE_KEY).orderBy("read_ts")
    return reads.select("topic", (F.row_number().over(order) > 1).alias("copy"),
                        (F.unix_micros("read_ts") - F.unix_micros(F.min("read_ts").over(order))).alias("value"))


def message_copies(delays: DataFrame) -> DataFrame:
    """Per topic of ``read_delays``: messages, copies and the exact quantiles of the copies' delays."""
    counts = delays.groupBy("topic").agg(F.count_if(~F.col("copy")).alias("messages"), F.count_if("copy").alias("copies"))
    spread = exact_quantiles(delays.where("copy").select("topic", "value"), ["topic"])
    return counts.join(spread, "topic", "left").select(
        "topic", "messages", "copies", *[F.col(n).alias(f"{n}_delay_us") for n in SHARES], F.col("most").alias("max_delay_us"))


def shard_load(records: DataFrame) -> DataFrame:
    """Per shard: records, bytes, their peaks within one second, and the key with the most bytes.

    One record per shard and sequence number; they are reduced per second and key first.
    """
    parts = (records.dropDuplicates(["shard_id", "seq_no"])
             .groupBy("shard_id", "partition_key", F.date_trunc("second", "arrival_ts").alias("second"))
             .agg(F.count(F.lit(1)).alias("records"), F.sum(F.length("data")).cast("bigint").alias("bytes")))
    peaks = (parts.groupBy("shard_id", "second").agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
             .groupBy("shard_id").agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"),
                                      F.max("records").alias("peak_records"), F.max("bytes").alias("peak_bytes")))
    keys = (parts.groupBy("shard_id", "partition_key").agg(F.sum("records").alias("n"), F.sum("bytes").alias("size"))
            .groupBy("shard_id").agg(F.min(F.struct((-F.col("size")).alias("less"), "partition_key", "n")).alias("hot")))
    return peaks.join(keys, "shard_id").select(
        "shard_id", "records", "bytes", "peak_records", "peak_bytes", F.col("hot.partition_key").alias("hot_key"),
        F.col("hot.n").alias("hot_key_records"), (-F.col("hot.less")).alias("hot_key_bytes"))
