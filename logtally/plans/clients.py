"""Active-client jobs over stored topic messages (table ``log_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtally.functions.timekeys import batch_end
from logtally.operators import clients as cl
from logtally.plans.topic_logs import events_of_messages
from logtally.session import job_dir
from logtally.sinks.handlers import print_batch
from logtally.sources.tables import LOG_MESSAGES, read_table, stream_table
from logtally.streaming.active_clients import (client_history, live_states, start_active_clients,
                                                start_client_history)
from logtally.streaming.runner import run_to_end

REPLAY = {"availableNow": True}


def last_batch_end_us(messages: DataFrame, batch_seconds: int):
    """Scalar subquery: end of the batch holding the latest message, in microseconds."""
    return messages.select(F.unix_micros(F.max(batch_end(F.col("msg_ts"), batch_seconds)))).scalar()


def _stream_clients(spark: SparkSession, folder: str, name: str, on_stale: str) -> DataFrame:
    root = job_dir(spark, name)
    q, stream_id = start_active_clients(stream_table(spark, folder, LOG_MESSAGES), root + "/states",
                                        root + "/checkpoint", on_stale=on_stale, handler=print_batch(10),
                                        trigger=REPLAY)
    run_to_end(q)
    end = last_batch_end_us(read_table(spark, folder, LOG_MESSAGES), 5)
    return live_states(spark, root + "/states", stream_id, end)


def active_clients_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Live addresses (hits, last-seen time) after the last 5 s batch, 60 s expiry; events
    that meet expired state are lost."""
    return _stream_clients(spark, folder, "active_clients_stream", "drop")


def active_clients_restart(spark: SparkSession, folder: str) -> DataFrame:
    """As ``active_clients_stream``, but events meeting expired state start it afresh."""
    return _stream_clients(spark, folder, "active_clients_restart", "restart")


def active_clients_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that an address held and the batches over which it stood; ``valid_to`` is NULL
    where it still stands after the last batch."""
    root = job_dir(spark, "active_clients_history")
    q, stream_id = start_client_history(stream_table(spark, folder, LOG_MESSAGES), root + "/states", root + "/checkpoint",
                                        handler=print_batch(10), trigger=REPLAY)
    run_to_end(q)
    end = last_batch_end_us(read_table(spark, folder, LOG_MESSAGES), 5)
    ended = F.when(F.unix_micros("valid_to") <= end, F.col("valid_to"))
    return client_history(spark, root + "/states", stream_id).withColumn("valid_to", ended)


def active_clients(spark: SparkSession, folder: str, on_stale: str = "drop") -> DataFrame:
    """The same live state computed from the stored messages in one batch job."""
    messages = read_table(spark, folder, LOG_MESSAGES)
    rule = cl.Expiry.of(5, 60, on_stale)
    final = cl.final_states(cl.client_batches(events_of_messages(messages, ("msg_ts",), ("ip", "ts")), 5), rule)
    return cl.live_at(final, last_batch_end_us(messages, 5))


def live_client_counts(spark: SparkSession, folder: str, batch_seconds: int = 5,
                       ttl_seconds: int = 60) -> DataFrame:
    """After every batch, idle ones included, the number of live addresses and their hits."""
    messages = read_table(spark, folder, LOG_MESSAGES)
    rule = cl.Expiry.of(batch_seconds, ttl_seconds)
    changes = cl.state_changes(cl.client_batches(events_of_messages(messages, ("msg_ts",), ("ip", "ts")), batch_seconds), rule)
    bounds = messages.select(F.unix_micros(F.min(batch_end(F.col("msg_ts"), batch_seconds))).alias("a"),
                             F.unix_micros(F.max(batch_end(F.col("msg_ts"), batch_seconds))).alias("b")).first()
    if bounds.a is None:
        return spark.createDataFrame([], "batch_end timestamp, live_ips bigint, live_hits bigint")
    # The series reads the changes twice; stored, they are worked out once.
    out = job_dir(spark, "live_client_counts") + "/changes"
    changes.groupBy("batch_us").agg(F.sum("d_ips").alias("d_ips"), F.sum("d_hits").alias("d_hits")).write.parquet(out)
    return cl.running_totals(spark.read.parquet(out), bounds.a, bounds.b, rule.batch_us)
