"""Each message once, remembered as ranges of offsets.

A topic numbers the messages of a partition in order, so the messages a stream has counted
are a few ranges of offsets per partition: the memory grows with the gaps between them,
not with the messages. Copies are recognised however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logtally.operators.joins import broadcast_if_bounded
from logtally.operators.messages import MESSAGE_KEY
from logtally.sinks.slots import BatchMemory

PARTITION = ["topic", "partition_id"]
RANGE_SCHEMA = "topic string, partition_id int, first bigint, last bigint"
COPY_SCHEMA = "_topic string, _partition int, _offset bigint, _first bigint"
#: Offsets are sorted and looked up in blocks of 2^20, so that one busy partition is spread over tasks.
BLOCK_BITS = 20


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join the overlapping and neighbouring ones of ``ranges`` within each partition."""
    order = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("starts", starts).withColumn("number", F.sum("starts").over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")) \
        .drop("number")


def offset_ranges(rows: DataFrame) -> DataFrame:
    """The ranges that the offsets of ``rows`` form within each block; rows without a topic are left out."""
    block = F.shiftright("msg_offset", BLOCK_BITS)
    place = F.row_number().over(Window.partitionBy(*PARTITION, "block").orderBy("msg_offset"))
    return (rows.where("topic is not null").select(*MESSAGE_KEY).distinct().withColumn("block", block)
            .withColumn("run", F.col("msg_offset") - place)
            .groupBy(*PARTITION, "block", "run").agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
            .select(*PARTITION, "first", "last"))


class SeenMessages:
    """Tells new messages from copies, batch by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.memory = BatchMemory(spark, path, RANGE_SCHEMA)
        self.copies = BatchMemory(spark, path + "_copies", COPY_SCHEMA)

    def _first_copies(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The first row of each message of a batch.

        Copies are few, so they are found by their coordinates alone and then left out where they
        lie: the texts are not moved, and messages that arrived together stay together."""
        numbered = messages.withColumn("_row", F.monotonically_increasing_id())
        repeated = (numbered.groupBy(*MESSAGE_KEY).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
                    .where("_n > 1").select(F.col("topic").alias("_topic"), F.col("partition_id").alias("_partition"),
                                            F.col("msg_offset").cast("bigint").alias("_offset"), "_first"))
        copies = broadcast_if_bounded(self.copies.keep(repeated, batch_id))
        same = (F.col("topic").eqNullSafe(F.col("_topic")) & F.col("partition_id").eqNullSafe(F.col("_partition"))
                & F.col("msg_offset").eqNullSafe(F.col("_offset")) & (F.col("_row") > F.col("_first")))
        return numbered.join(copies, same, "left_anti").drop("_row")

    def new_rows(self, rows: DataFrame, batch_id: int, within: tuple[str, ...] = (), dealt: bool = False) -> DataFrame:
        """The rows of messages that no earlier batch has held, each once.

        ``within`` names the columns that tell the rows of one message apart. With ``dealt``, rows are
        dealt by their message's coordinates, so that copies lie in one task and go there."""
        once = rows.dropDuplicates([*MESSAGE_KEY, *within]) if within or dealt else self._first_copies(rows, batch_id)
        seen = self.memory.before(batch_id)
        if seen is None:
            return once
        blocks = seen.select(F.col("topic").alias("_topic"), F.col("partition_id").alias("_partition"), "first", "last",
                             F.explode(F.sequence(F.shiftright("first", BLOCK_BITS), F.shiftright("last", BLOCK_BITS)))
                             .alias("_block"))
        same = ((F.col("topic") == F.col("_topic")) & (F.col("partition_id") == F.col("_partition"))
                & (F.shiftright("msg_offset", BLOCK_BITS) == F.col("_block"))
                & F.col("msg_offset").between(F.col("first"), F.col("last")))
        return once.join(blocks, same, "left_anti")

    def remember(self, rows: DataFrame, batch_id: int) -> None:
        """Add the messages of ``rows``, the new ones of batch ``batch_id``, to those seen."""
        ranges, seen = offset_ranges(rows), self.memory.before(batch_id)
        self.memory.keep(merge_ranges(ranges if seen is None else seen.unionByName(ranges)), batch_id)
