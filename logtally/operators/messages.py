"""Topic messages: one message per coordinate, decoded and split into lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logtally.functions.encoding import decode_utf8, split_lines

MESSAGE_KEY = ("topic", "partition_id", "msg_offset")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition_id, msg_offset); rows read twice are exact copies.

    Streams remember the messages they have seen as ranges of offsets instead (``streaming.seen``)."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def message_lines(messages: DataFrame, keep: tuple[str, ...] = MESSAGE_KEY + ("msg_ts",),
                  every_message: bool = False) -> DataFrame:
    """One row per line of each message: ``keep`` columns, ``line_index`` (0-based) and ``line``.

    The value is decoded as UTF-8 (invalid bytes become U+FFFD) and split at each line
    feed, trailing empty pieces dropped: an empty value gives one empty line, a NULL value
    none, and a carriage return before a line feed stays in its line. With ``every_message`` a
    message without lines has one row, its ``line`` NULL.
    """
    explode = F.posexplode_outer if every_message else F.posexplode
    pieces = split_lines(decode_utf8(F.col("value")))
    return messages.select(*keep, explode(pieces).alias("line_index", "line")) \
        .withColumn("line_index", F.col("line_index").cast("int"))
