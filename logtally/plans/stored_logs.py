"""Jobs over stored access-log files (table ``log_files``) and the geolocation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtally.operators import events as ev, geo, reports
from logtally.operators.partitions import spread
from logtally.operators.segments import client_behaviour, client_segments as group_clients
from logtally.session import job_dir
from logtally.sinks.records import write_report_records
from logtally.sources.tables import GEO_BLOCKS, GEO_PLACES, LOG_FILES, read_table

FILE_KEY = ("file_name", "line_no")


def parsed_files(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("file_name", "line_no", "value")
                 ) -> DataFrame:
    """Every stored log line with its parsed event (NULL when rejected)."""
    return ev.parse_lines(spread(read_table(spark, folder, LOG_FILES).select(*columns)))


def file_events(spark: SparkSession, folder: str, keep: tuple[str, ...] = FILE_KEY,
                fields: tuple[str, ...] = ev.EVENT_FIELDS) -> DataFrame:
    """Accepted events of the stored lines: ``keep`` columns of the table and the event
    ``fields`` a job needs."""
    return ev.accepted_events(parsed_files(spark, folder, (*keep, "value")), keep, fields)


# Event fields the aggregate reports read.
IP_TS = ("ip", "ts")
REPORT_FIELDS = ("ip", "ts", "status_code")


def ranges(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    r = geo.geo_ranges(read_table(spark, folder, GEO_BLOCKS), read_table(spark, folder, GEO_PLACES))
    if check:
        geo.check_no_overlap(r)
    return r


def log_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ten-field events of the stored lines in strict combined format."""
    return file_events(spark, folder)


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored lines that do not parse to a quarantine table and return it."""
    out = job_dir(spark, "log_rejects") + "/quarantine"
    ev.rejected_lines(parsed_files(spark, folder), FILE_KEY + ("value",)).write.parquet(out)
    return spark.read.parquet(out)


def geo_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """IPv4 ranges with country, city and coordinates; fails if two ranges overlap."""
    return ranges(spark, folder)


def locate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with country, city, latitude and longitude; unknown addresses dropped."""
    located = geo.locate(file_events(spark, folder, FILE_KEY, IP_TS), ranges(spark, folder, check=False))
    return located.select("file_name", "line_no", "ip", "ts", "country", "city", "lat", "lon")


def client_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_activity(file_events(spark, folder, (), IP_TS))


def status_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_minute_counts(file_events(spark, folder, (), ("ts", "status_code")))


def distinct_clients_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_clients_per_minute(file_events(spark, folder, (), IP_TS))


def first_seen_clients_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_seen_clients_per_minute(file_events(spark, folder, (), IP_TS))


def top_clients(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_clients(file_events(spark, folder, (), ("ip",)), 10)


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    located = geo.locate(file_events(spark, folder, (), IP_TS), ranges(spark, folder, check=False))
    return reports.top_locations(located, 10)


def location_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    located = geo.locate(file_events(spark, folder, (), IP_TS), ranges(spark, folder, check=False))
    return reports.location_minute_counts(located)


def unlocated_addresses(spark: SparkSession, folder: str) -> DataFrame:
    located = geo.locate(file_events(spark, folder, (), IP_TS), ranges(spark, folder, check=False), how="left")
    return reports.unlocated_addresses(located)


def log_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.file_quality(parsed_files(spark, folder, ("file_name", "value")))


def approx_distinct_clients_per_location(spark: SparkSession, folder: str) -> DataFrame:
    located = geo.locate(file_events(spark, folder, (), IP_TS), ranges(spark, folder, check=False))
    return reports.approx_visitors_per_location(located)


def error_rates_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Hits, 4xx and 5xx counts and the error share per event minute of the stored logs."""
    return reports.error_rates_per_minute(file_events(spark, folder, (), ("ts", "status_code")))


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's visits, a visit ending when it is idle for more than 30 minutes."""
    events = file_events(spark, folder, FILE_KEY, ("ip", "ts", "path", "response_size"))
    return reports.visitor_sessions(events, idle_seconds=1800)


def client_segments(spark: SparkSession, folder: str, segments: int = 5) -> DataFrame:
    """The stored logs' client addresses in groups of like behaviour."""
    events = file_events(spark, folder, (), ("ip", "path", "status_code"))
    return group_clients(client_behaviour(events), segments)


def run_log_reports(spark: SparkSession, lines: DataFrame, range_table: DataFrame,
                    output: str) -> DataFrame:
    """Parse the lines once, count per status, minute and location, and write the three
    reports as text records under ``output`` (``status_counts``, ``volume_counts``,
    ``country_counts``). Returns the reports in the combined layout.

    The parsed events are written once to a staging table under the output folder and
    the three reports read it back, so the text is parsed a single time and lineage is
    cut at a durable point (an executor lost later does not re-parse the input).
    """
    staged = f"{output.rstrip('/')}/_events"
    events = ev.accepted_events(ev.parse_lines(spread(lines)), (), REPORT_FIELDS)
    events.write.mode("overwrite").parquet(staged)
    events = spark.read.parquet(staged)
    combined = reports.report_counts(geo.locate(events, range_table, how="left"))
    combined.write.mode("overwrite").parquet(f"{output.rstrip('/')}/_reports")
    result = spark.read.parquet(f"{output.rstrip('/')}/_reports")

    def one(name: str) -> DataFrame:
        return result.where(F.col("report") == name)

    write_report_records(one("status"), one("minute"), one("location"), output)
    return result


def log_reports_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Hits per status, per event minute and per location from the stored log lines,
    written as text records; returns the three reports in one table."""
    out = job_dir(spark, "log_reports_batch")
    lines = read_table(spark, folder, LOG_FILES).select("value")
    return run_log_reports(spark, lines, ranges(spark, folder, check=False), out)
