"""Jobs over stored topic messages (table ``log_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtally.operators import events as ev, reports
from logtally.operators.messages import MESSAGE_KEY, distinct_messages, message_lines
from logtally.session import job_dir
from logtally.sources.tables import LOG_MESSAGES, MESSAGE_READS, SHARD_RECORDS, read_table

LINE_KEY = MESSAGE_KEY + ("line_index",)
LINE_COLUMNS = LINE_KEY + ("msg_ts",)


def parsed_message_lines(messages: DataFrame) -> DataFrame:
    """Each line of each distinct message, with its parsed event (NULL when rejected)."""
    return ev.parse_lines(message_lines(distinct_messages(messages)), "line")


def events_of_messages(messages: DataFrame, keep: tuple[str, ...] = LINE_COLUMNS,
                       fields: tuple[str, ...] = ev.EVENT_FIELDS) -> DataFrame:
    """Typed events of the accepted lines: ``keep`` columns (message coordinates, line
    index, arrival) and the event ``fields`` a job needs."""
    return ev.accepted_events(parsed_message_lines(messages), keep, fields)


def message_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the stored messages, split them into lines and parse the access-log lines."""
    return events_of_messages(read_table(spark, folder, LOG_MESSAGES))


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the message lines that are not access-log lines to a quarantine table."""
    out = job_dir(spark, "message_rejects") + "/quarantine"
    parsed = parsed_message_lines(read_table(spark, folder, LOG_MESSAGES))
    ev.rejected_lines(parsed, LINE_COLUMNS + ("line",)).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_delivery(messages: DataFrame) -> DataFrame:
    """Per topic: rows, distinct messages, re-read rows, and producer retries.

    A retry repeats a message's partition, key (NULL keys alike) and non-NULL value at a
    new offset. Values are compared by SHA-256 digest and length, so the shuffle carries
    a fixed-size content key instead of the payload."""
    content = F.when(F.col("value").isNotNull(),
                     F.concat(F.sha2(F.col("value"), 256), F.lit(":"), F.length("value").cast("string")))
    per_msg = (messages.select("topic", "partition_id", "msg_offset", "msg_key", content.alias("content"))
               .groupBy("topic", "partition_id", "msg_offset")
               .agg(F.count(F.lit(1)).alias("copies"), F.first("msg_key").alias("msg_key"),
                    F.first("content").alias("content")))
    per_topic = per_msg.groupBy("topic").agg(F.sum("copies").cast("bigint").alias("rows"),
                                             F.count(F.lit(1)).alias("messages"))
    retried = (per_msg.where(F.col("content").isNotNull())
               .groupBy("topic", "partition_id", "msg_key", "content").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("topic").agg(F.sum(F.col("n") - 1).cast("bigint").alias("retried")))
    return (per_topic.join(retried, "topic", "left")
            .select("topic", "rows", "messages", (F.col("rows") - F.col("messages")).alias("reread"),
                    F.coalesce("retried", F.lit(0)).cast("bigint").alias("retried")))


def message_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_delivery(read_table(spark, folder, LOG_MESSAGES))


def message_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far events lag behind their arrival, per topic and partition."""
    out = job_dir(spark, "message_lag") + "/events"
    events_of_messages(read_table(spark, folder, LOG_MESSAGES), ("topic", "partition_id", "msg_ts"), ("ts",)) \
        .write.parquet(out)
    return reports.message_lag(spark.read.parquet(out))


def message_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How long after its first read a message is read again, per topic."""
    out = job_dir(spark, "message_copies") + "/delays"
    reports.read_delays(read_table(spark, folder, MESSAGE_READS)).write.parquet(out)
    return reports.message_copies(spark.read.parquet(out))


def shard_load(spark: SparkSession, folder: str) -> DataFrame:
    """How evenly the sharded stream's records are spread."""
    return reports.shard_load(read_table(spark, folder, SHARD_RECORDS))


def minute_settling(spark: SparkSession, folder: str) -> DataFrame:
    events = events_of_messages(read_table(spark, folder, LOG_MESSAGES), ("msg_ts",), ("ts",))
    return reports.minute_settling(events)


def approx_distinct_clients_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    events = events_of_messages(read_table(spark, folder, LOG_MESSAGES), (), ("ip", "ts"))
    return reports.approx_distinct_per_minute(events)
