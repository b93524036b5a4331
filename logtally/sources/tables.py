"""Stored tables of a data folder, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

LOG_MESSAGES = "log_messages"
MESSAGE_READS = "message_reads"
LOG_FILES = "log_files"
TEXT_LINES = "text_lines"
SHARD_RECORDS = "shard_records"
GEO_BLOCKS = "geo_blocks"
GEO_PLACES = "geo_places"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; Catalyst prunes columns and pushes filters down."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored table as a stream with the file source.

    The table's own schema is given to the reader, and a glob names the file so that a
    single-file table replays as well as a folder of files.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", folder.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def stream_in_parts(table: DataFrame, time_col: str, parts: int, folder: str, file_rows: int = 50_000) -> DataFrame:
    """Replay ``table`` as a stream of up to ``parts`` batches in order of ``time_col``.

    Its rows are first written to ``folder``, stretch of time by stretch; stretches hold about the
    same number of rows, each in the same number of files of about ``file_rows`` rows, which one
    batch takes together. Rows without a time come with the first."""
    spark, time = table.sparkSession, F.unix_micros(time_col)
    cuts, rows = table.select(F.percentile_approx(time, [i / parts for i in range(1, parts)], 10_000), F.count(F.lit(1))).first()
    cuts, files = cuts or [], max(1, rows // (parts * file_rows))
    part = sum((F.coalesce(time > cut, F.lit(False)).cast("int") for cut in sorted(set(cuts))), F.lit(0))
    for i in range(len(set(cuts)) + 1):
        stretch = table.where(part == i)
        (stretch.repartition(files) if files > 1 else stretch.coalesce(1)).write.parquet(f"{folder}/part={i}")
    return (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(folder + "/part=*"))
