"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores)
    before CPU-heavy per-row work.

    Input made of a few large splits would otherwise parse in a few tasks. Tables read
    as many splits, the usual case at scale, are returned as they are, with no shuffle.
    Call it on a table as read: behind a shuffle, asking for the number of partitions would
    run that shuffle. Only for batch DataFrames; a stream is returned unchanged.
    """
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
