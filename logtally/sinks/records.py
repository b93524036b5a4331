"""Text records, one per line, in the ``Name(field,field)`` layout, such as ``StatusCount(200,385)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def record(name: str, *fields: Column) -> Column:
    """``name(f1,f2,...)`` as one string column."""
    parts = [F.lit(name + "(")]
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(f.cast("string"))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def write_records(df: DataFrame, text: Column, path: str) -> None:
    """Write one text record per row to ``path`` (replacing what was there)."""
    df.select(text.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def write_word_counts(counts: DataFrame, path: str) -> None:
    """``WordCount(<word>,<count>)`` per word."""
    write_records(counts, record("WordCount", F.col("word"), F.col("count")), path)


def read_word_counts(spark, path: str) -> DataFrame:
    """Read ``WordCount(<word>,<count>)`` records back; the count follows the last comma."""
    body = F.expr("substring(value, 11, length(value) - 11)")
    count = F.substring_index(body, ",", -1)
    word = body.substr(F.lit(1), F.length(body) - F.length(count) - 1)
    return (spark.read.option("lineSep", "\n").text(path)
            .select(word.alias("word"), count.cast("bigint").alias("count")))


def write_report_records(status: DataFrame, minute: DataFrame, location: DataFrame,
                         output: str) -> None:
    """The three log reports as ``StatusCount(200,385)``, ``LogVolume(29540880,12)`` and
    ``LocationVisit(US,<empty>,7)`` records in ``status_counts``, ``volume_counts`` and
    ``country_counts``."""
    root = output.rstrip("/")
    write_records(status, record("StatusCount", F.col("status_code"), F.col("total_count")),
                  f"{root}/status_counts")
    write_records(minute, record("LogVolume", F.col("epoch_minute"), F.col("total_count")),
                  f"{root}/volume_counts")
    write_records(location, record("LocationVisit", F.col("country"), F.col("city"),
                                   F.col("total_count")), f"{root}/country_counts")
