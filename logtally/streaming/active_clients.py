"""The active-clients job: running hits and last-seen time per address from a topic."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from logtally.functions.timekeys import batch_end
from logtally.operators.clients import (HISTORY_SCHEMA, MICROS, PART_SCHEMA, STREAM_OUTPUT_SCHEMA, STREAM_STATE_SCHEMA,
                                        Expiry, reduce_chunks, update_history_stream, update_state_stream)
from logtally.sinks.counters import stream_identity
from logtally.sinks.handlers import BatchHandler
from logtally.streaming.log_reports import batch_events, dedupe_messages

STATE_SCHEMA = "ip string, last_seen_us long, hits long, touched_us long, expires_us long, live boolean"


def _update_addresses(messages: DataFrame, update: Callable, schema: str, batch_seconds: int) -> DataFrame:
    """Reduce the messages' events per address and batch, and apply ``update`` to each address's batches."""
    rows = batch_events(dedupe_messages(messages)).select(
        "ip", F.unix_micros(batch_end(F.col("msg_ts"), batch_seconds)).alias("batch_us"),
        F.unix_micros("ts").alias("ts_us"))
    return rows.mapInPandas(reduce_chunks, PART_SCHEMA).groupBy("ip").applyInPandasWithState(
        update, schema, STREAM_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_active_clients(messages: DataFrame, table: str, checkpoint: str,
                         batch_seconds: int = 5, ttl_seconds: int = 60, on_stale: str = "drop",
                         handler: BatchHandler | None = None, trigger: Mapping[str, object] | None = None,
                         keep_seconds: int | None = None) -> tuple[StreamingQuery, str]:
    """Track every address's state through a stream of topic messages.

    The messages' access-log events are reduced per address and fixed batch of arrival
    time; Spark keeps each address's batches in the checkpoint, a few numbers for each, so
    that late messages still count in their own batch. With ``keep_seconds``, an address's
    batches that long before its newest one are folded into one state, which bounds what is
    kept and read for an address; later messages for them are left out. Each micro-batch's new states are
    written to ``table`` as that batch's partition, so a replayed micro-batch overwrites
    its own output. After each micro-batch ``handler`` is given the whole live state,
    latest addresses first, with the end of the newest batch; this reads the stored states.
    """
    rule, keep = Expiry.of(batch_seconds, ttl_seconds, on_stale), None if keep_seconds is None else keep_seconds * MICROS
    states = _update_addresses(messages, update_state_stream(rule, keep), STREAM_OUTPUT_SCHEMA, batch_seconds)

    def live(spark: SparkSession, stream_id: str) -> tuple[int | None, DataFrame]:
        end = latest_states(spark, table, stream_id).agg(F.max("touched_us")).first()[0]
        return end, live_states(spark, table, stream_id, end)
    return _start(states, table, checkpoint, live, handler, trigger)


def start_client_history(messages: DataFrame, table: str, checkpoint: str,
                         batch_seconds: int = 5, ttl_seconds: int = 60, on_stale: str = "drop",
                         handler: BatchHandler | None = None, trigger: Mapping[str, object] | None = None,
                         keep_seconds: int | None = None) -> tuple[StreamingQuery, str]:
    """As ``start_active_clients``, but keep every state an address has held and for how long.

    A late message corrects the history from its own batch on; only what it changes is written.
    ``keep_seconds`` is as there."""
    rule, keep = Expiry.of(batch_seconds, ttl_seconds, on_stale), None if keep_seconds is None else keep_seconds * MICROS
    states = _update_addresses(messages, update_history_stream(rule, keep), HISTORY_SCHEMA, batch_seconds)

    def live(spark: SparkSession, stream_id: str) -> tuple[int | None, DataFrame]:
        history = client_history(spark, table, stream_id)
        end = history.agg(F.unix_micros(F.max("valid_from"))).first()[0]
        return end, history_at(history, end)
    return _start(states, table, checkpoint, live, handler, trigger)


def _start(states: DataFrame, table: str, checkpoint: str, live: Callable, handler: BatchHandler | None,
           trigger: Mapping[str, object] | None) -> tuple[StreamingQuery, str]:
    stream_id = stream_identity(states.sparkSession, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/stream_id={stream_id}/batch_id={batch_id}")
        if handler:
            end, rows = live(batch.sparkSession, stream_id)
            if end is not None:
                handler(datetime.fromtimestamp(end / MICROS, timezone.utc), batch_id,
                        {"active_clients": rows.orderBy(F.desc("last_seen"), "ip")})

    writer = states.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(), stream_id


def client_history(spark: SparkSession, table: str, stream_id: str) -> DataFrame:
    """Every state each address has held: ``ip, valid_from, valid_to, last_seen, hits``.

    ``valid_to`` is the end of the batch that changed or removed the state; that of an address's
    last state is when it expires, also if that is still to come."""
    rows = (spark.read.schema(HISTORY_SCHEMA + ", stream_id string, batch_id bigint")
            .option("basePath", table).parquet(table).where(F.col("stream_id") == stream_id))
    later = Window.partitionBy("ip").orderBy(F.desc("batch_id")).rangeBetween(Window.unboundedPreceding, -1)
    kept = rows.withColumn("replaced", F.min("replaces_us").over(later)).where(
        "from_us is not null and (replaced is null or from_us < replaced)")
    return kept.select("ip", F.timestamp_micros("from_us").alias("valid_from"), F.timestamp_micros("to_us").alias("valid_to"),
                       F.timestamp_micros("last_seen_us").alias("last_seen"), "hits")


def history_at(history: DataFrame, end_us) -> DataFrame:
    """Addresses holding state after the batch ending at ``end_us``: ``ip, last_seen, hits``."""
    return history.where((F.unix_micros("valid_from") <= end_us) & (F.unix_micros("valid_to") > end_us)) \
        .select("ip", "last_seen", "hits")


def latest_states(spark, table: str, stream_id: str) -> DataFrame:
    """Each address's most recent state written by the stream ``stream_id``."""
    d = (spark.read.schema(STATE_SCHEMA + ", stream_id string, batch_id bigint")
         .option("basePath", table).parquet(table).where(F.col("stream_id") == stream_id))
    latest = d.groupBy("ip").agg(F.max_by(F.struct("live", "last_seen_us", "hits", "touched_us", "expires_us"),
                                          "batch_id").alias("s"))
    return latest.select("ip", "s.*")


def live_states(spark, table: str, stream_id: str, end_us) -> DataFrame:
    """Addresses holding state after the batch ending at ``end_us``: ``ip, last_seen, hits``."""
    s = latest_states(spark, table, stream_id)
    return (s.where(F.col("live") & (F.col("expires_us") > end_us))
            .select("ip", F.timestamp_micros("last_seen_us").alias("last_seen"), "hits"))
