"""Access-log lines to typed events, and the quarantine of lines that do not parse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from logtally.functions.access_log import EVENT_FIELDS, with_parsed_log

PARSED = "_event"


def parse_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Add the parsed event struct (NULL for a rejected line) to every line."""
    return with_parsed_log(lines, line_col, PARSED)


def _rows_where(parsed: DataFrame, row: F.Column) -> DataFrame:
    """Rows of ``parsed`` for which the struct ``row`` is not NULL, as its fields.

    Written as a generator over a zero-or-one element array rather than a filter: a
    filter would be pushed below the staged parsing projections with every expression
    inlined into it, running the line pattern many times over; a generator is not."""
    return parsed.select(F.inline(F.array_compact(F.array(row))))


def accepted_events(parsed: DataFrame, keep: Sequence[str],
                    fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Accepted lines of a parsed table as ``keep`` columns plus the event ``fields``
    (all ten by default). Name only the columns a job uses: the generator that selects
    the rows carries exactly these, so the scan reads no more than they need."""
    cols = [F.col(k).alias(k) for k in keep] + [F.col(f"{PARSED}.{f}").alias(f) for f in fields]
    return _rows_where(parsed, F.when(F.col(PARSED).isNotNull(), F.struct(*cols)))


def all_lines(parsed: DataFrame, keep: Sequence[str], fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Every line of a parsed table as ``keep`` columns plus the event ``fields``, NULL for a rejected line."""
    return parsed.select(F.inline(F.array(F.struct(*[F.col(k) for k in keep],
                                                   *[F.col(f"{PARSED}.{f}").alias(f) for f in fields]))))


def rejected_lines(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rejected lines of a parsed table, as ``keep`` columns."""
    return _rows_where(parsed, F.when(F.col(PARSED).isNull(), F.struct(*[F.col(k) for k in keep])))


def log_events(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no"),
               line_col: str = "value") -> DataFrame:
    """Typed events of the accepted lines, one row per accepted line, duplicates kept."""
    return accepted_events(parse_lines(lines, line_col), keep)


def log_rejects(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no", "value"),
                line_col: str = "value") -> DataFrame:
    """Lines that are not accepted, exactly as stored."""
    return rejected_lines(parse_lines(lines, line_col), keep)
