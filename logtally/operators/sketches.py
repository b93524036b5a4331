"""Sketches: frequent items in bounded memory, and distinct counts."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from logtally.session import job_dir

# Code of this module runs in Python workers; ship it with the functions that use it,
# so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra–Gries summary of one partition, holding at most ``capacity`` counters.

    Each Arrow batch is counted exactly, merged into the summary, and the summary is cut
    back by subtracting its (capacity + 1)-th largest count; an estimate never exceeds
    the true count and falls short of it by at most n / (capacity + 1)."""
    summary = pd.Series(dtype="int64")
    seen = 0
    for batch in batches:
        seen += len(batch)
        counted = batch["item"].value_counts()
        summary = summary.add(counted, fill_value=0).astype("int64")
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    # The partition's summary, and its number of items under a NULL item.
    yield pd.DataFrame({"item": list(summary.index.astype(object)) + [None],
                        "count": list(summary.values.astype("int64")) + [seen]})


def frequent_items(items: DataFrame, item_col: str, phi: float, work_dir: str | None = None) -> DataFrame:
    """Items whose share of all occurrences may exceed ``phi``, with estimated counts.

    Every item with a true count above φN is returned; none with a true count below
    φN/2; each ``count_est`` is within φN/2 below the true count. Each partition keeps a
    Misra–Gries summary of 2/φ counters and counts its items; the summaries (at most
    partitions × 2/φ rows) are written once under ``work_dir`` (default: a new folder
    in the shared folder), then added up per item and cut back once more by the
    (2/φ + 1)-th largest sum, which keeps the combined error within N/(2/φ + 1) < φN/2.
    No item is counted exactly and no partition holds more than 2/φ counters between
    batches; the items are read once.
    """
    spark = items.sparkSession
    capacity = int(2 / phi) + 1
    folder = work_dir or job_dir(spark, "frequent-items")
    (items.select(F.col(item_col).alias("item"))
     .mapInPandas(lambda it: _misra_gries(it, capacity), "item string, count long")
     .write.parquet(folder))
    summaries = spark.read.parquet(folder)
    total = summaries.where(F.col("item").isNull()).select(F.sum("count")).scalar()
    merged = (summaries.where(F.col("item").isNotNull())
              .groupBy("item").agg(F.sum("count").alias("count")))
    cut = merged.orderBy(F.desc("count")).limit(capacity + 1).select(
        F.when(F.count(F.lit(1)) > capacity, F.min("count")).otherwise(F.lit(0)).alias("cut"))
    est = F.col("count") - cut.scalar()
    return (merged.select("item", est.alias("count_est"))
            .where(F.col("count_est") >= total * F.lit(phi / 2)))
