"""Ingest: raw topic messages to a typed event table and a quarantine of bad lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtally.operators import events as ev
from logtally.operators.messages import MESSAGE_KEY, message_lines
from logtally.sinks.counters import stream_identity
from logtally.streaming.log_reports import dedupe_messages, numbered
from logtally.streaming.seen import SeenMessages

LINE_COLUMNS = MESSAGE_KEY + ("line_index", "msg_ts")
EVENT_SCHEMA = ("topic string, partition_id int, msg_offset bigint, line_index int, msg_ts timestamp, "
                "ip string, client_identity string, user_id string, ts timestamp, method string, "
                "path string, status_code int, response_size bigint, referrer string, user_agent string")
REJECT_SCHEMA = ("topic string, partition_id int, msg_offset bigint, line_index int, msg_ts timestamp, "
                 "line string")


def start_event_ingest(messages: DataFrame, events_table: str, quarantine_table: str,
                       checkpoint: str, trigger: Mapping[str, object] | None = None,
                       spread_to: int | None = None) -> tuple[StreamingQuery, str]:
    """Append each batch's accepted lines to ``events_table`` and rejected lines to
    ``quarantine_table``.

    Both are written as the batch's own partition (``stream_id``, ``batch_id``), replaced
    if the batch runs again, so across stops and restarts every line lands exactly once.
    Copies of a message (same topic, partition and offset) add nothing; a retried
    message at a new offset adds its own rows. Numbered messages are dealt by their coordinates,
    where copies meet, and parsed there, so that they move once and parsed lines not at all;
    others are spread over ``spread_to`` tasks, as for ``start_counting``."""
    spark = messages.sparkSession
    stream_id = stream_identity(spark, checkpoint)

    by_offset = numbered(messages)
    seen = SeenMessages(spark, f"{events_table.rstrip('/')}_memory/{stream_id}") if by_offset else None

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        once = seen.new_rows(batch.repartition(*MESSAGE_KEY), batch_id, dealt=True) if seen else batch
        parsed = ev.parse_lines(message_lines(once, every_message=True), "line").persist()
        try:
            part = f"stream_id={stream_id}/batch_id={batch_id}"
            ev.accepted_events(parsed, LINE_COLUMNS).write.mode("overwrite").parquet(
                f"{events_table.rstrip('/')}/{part}")
            ev.rejected_lines(parsed, LINE_COLUMNS + ("line",)).where("line is not null").write.mode("overwrite").parquet(
                f"{quarantine_table.rstrip('/')}/{part}")
            if seen:
                seen.remember(parsed, batch_id)
        finally:
            parsed.unpersist()

    rows = messages if by_offset else dedupe_messages(messages)
    rows = rows.repartition(spread_to) if spread_to and not by_offset else rows
    writer = rows.select(*MESSAGE_KEY, "msg_ts", "value").writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(), stream_id


def read_ingested(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows an ingest stream has written to ``table`` (every stream id), without the
    batch bookkeeping columns."""
    d = (spark.read.schema(schema + ", stream_id string, batch_id bigint")
         .option("basePath", table).parquet(table))
    return d.drop("stream_id", "batch_id")

