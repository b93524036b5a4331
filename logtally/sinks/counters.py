"""Running totals that stay right across replays, stops and restarts.

A report table keeps, for every batch, that batch's counts of each report as one
partition, ``<path>/stream_id=<s>/batch_id=<n>/report=<name>``; totals are the sum of all
partitions on read. All reports of a batch are written by one job into the batch's own
folder, so they commit together, and a batch that runs again after a failure replaces
its folder instead of adding twice. Every stream (one per checkpoint) writes under its
own ``stream_id``, because batch ids start again at 0 with a new checkpoint. Other
sources, such as a one-off backfill, add their counts under a stable ``stream_id`` of
their own, so running them twice changes nothing.

Compaction sums all parts into one snapshot, ``<path>_snapshots/version=<v>``. Next to it,
``<path>_versions/version=<v>`` names the last batch of each stream that the snapshot holds. That
is one file, written last, so readers pass from the parts to the snapshot in one step and see
every count once. They leave out the parts of batches that their snapshot holds, also of one
that runs again later.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

VALUE = "total_count"
SKETCH = "sketch"


class ReportTable:
    """Counts of several reports, each with its own key columns, stored per batch."""

    def __init__(self, spark: SparkSession, path: str, reports: Mapping[str, Mapping[str, str]],
                 sketch: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.reports = {name: dict(keys) for name, keys in reports.items()}
        self.columns: dict[str, str] = {}
        for keys in self.reports.values():
            for k, t in keys.items():
                if self.columns.setdefault(k, t) != t:
                    raise ValueError(f"column {k} has two types: {self.columns[k]} and {t}")
        self.sketch = sketch
        cols = [f"`{k}` {t}" for k, t in self.columns.items()] + [f"`{VALUE}` bigint"]
        if sketch:
            cols.append(f"`{SKETCH}` binary")
        self.data_schema = ", ".join(cols)
        self.schema = self.data_schema + ", stream_id string, batch_id bigint, report string"
        self._written: list[str] = []
        self._replaced: list[str] = []

    def create(self) -> "ReportTable":
        """Create the table when absent; an existing table is left as it is."""
        empty = self.spark.createDataFrame([], self.schema)
        empty.write.mode("ignore").partitionBy("stream_id", "batch_id", "report").parquet(self.path)
        return self

    def _aligned(self, name: str, counts: DataFrame) -> DataFrame:
        cols = []
        for k, t in self.columns.items():
            src = F.col(k) if k in self.reports[name] else F.lit(None)
            cols.append(src.cast(t).alias(k))
        cols.append(F.col(VALUE).cast("bigint").alias(VALUE))
        if self.sketch:
            cols.append((F.col(SKETCH) if SKETCH in counts.columns else F.lit(None)).cast("binary").alias(SKETCH))
        return counts.select(*cols, F.lit(name).alias("report"))

    def add(self, results: Mapping[str, DataFrame], stream_id: str, batch_id: int) -> None:
        """Store the counts of one batch (a DataFrame per report) with one write job."""
        frames = [self._aligned(name, df) for name, df in results.items()]
        union = frames[0]
        for f in frames[1:]:
            union = union.unionByName(f)
        self.store(union, stream_id, batch_id)

    def _part(self, stream_id: str, batch_id: int) -> str:
        return f"{self.path}/stream_id={stream_id}/batch_id={int(batch_id)}"

    def store(self, counts: DataFrame, stream_id: str, batch_id: int) -> None:
        """Store the counts of one batch, all reports in one table told apart by ``report``."""
        path = self._part(stream_id, batch_id)
        counts.select(*self.columns, VALUE, *([SKETCH] if self.sketch else []), "report") \
            .write.mode("overwrite").partitionBy("report").parquet(path)
        self._written.append(path)

    def part(self, name: str, stream_id: str, batch_id: int) -> DataFrame:
        """What one batch added to report ``name``: its keys and ``total_count``."""
        rows = self.spark.read.schema(self.data_schema + ", report string").parquet(self._part(stream_id, batch_id))
        return rows.where(F.col("report") == name).select(*self.reports[name], VALUE)

    def _version(self) -> tuple[int, dict[str, int]]:
        """The newest snapshot's number (0: none) and the last batch of each stream that it holds."""
        try:
            versions = self.spark.read.schema("stream_id string, last_batch bigint, version int").parquet(
                self.path + "_versions")
        except AnalysisException:
            return 0, {}
        newest = versions.where(F.col("version") == versions.select(F.max("version")).scalar()).collect()
        return max((r["version"] for r in newest), default=0), {r["stream_id"]: r["last_batch"] for r in newest}

    def _parts_since(self, last: Mapping[str, int]) -> DataFrame:
        """The parts of all batches but those up to the ``last`` of their stream."""
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)
        for stream, batch in last.items():
            rows = rows.where((F.col("stream_id") != stream) | (F.col("batch_id") > batch))
        return rows

    def deltas(self, name: str | None = None, stream_id: str | None = None) -> DataFrame:
        """The stored counts of report ``name`` (default: of all), several rows for a key: those of
        the newest snapshot and of every batch since. Parts that the snapshot replaces are not opened."""
        version, last = self._version()
        rows = self._parts_since(last)
        if version:
            rows = rows.unionByName(
                self.spark.read.schema(self.data_schema + ", stream_id string, report string")
                .parquet(f"{self.path}_snapshots/version={version}"), allowMissingColumns=True)
        if name is not None:
            rows = rows.where(F.col("report") == name)
        return rows if stream_id is None else rows.where(F.col("stream_id") == stream_id)

    def compact(self) -> None:
        """Replace all parts by one snapshot with one row per stream, report and key.

        Run it between the batches of the streams that write here, one compaction at a time.
        Parts that this object wrote are deleted one compaction after they were replaced, when
        readers have moved on; those of earlier runs stay until their owner removes them."""
        version, last = self._version()
        new = self._parts_since(last).groupBy("stream_id").agg(F.max("batch_id").alias("last")).collect()
        if not new:
            return
        ends = last | {r["stream_id"]: r["last"] for r in new}
        keys = ["stream_id", "report", *self.columns]
        sums = [F.sum(VALUE).cast("bigint").alias(VALUE)]
        if self.sketch:
            sums.append(F.hll_union_agg(SKETCH, True).alias(SKETCH))
        self.deltas().groupBy(*keys).agg(*sums).write.mode("overwrite").partitionBy("stream_id", "report").parquet(
            f"{self.path}_snapshots/version={version + 1}")
        self.spark.createDataFrame(list(ends.items()), "stream_id string, last_batch bigint").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}_versions/version={version + 1}")
        for path in self._replaced:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self._replaced, self._written = self._written, []

    def totals(self, name: str, stream_id: str | None = None) -> DataFrame:
        """One row per key of report ``name`` with a positive total; with ``stream_id``,
        that stream's batches only."""
        keys = list(self.reports[name])
        return (self.deltas(name, stream_id).groupBy(*keys)
                .agg(F.sum(VALUE).cast("bigint").alias(VALUE)).where(F.col(VALUE) > 0))

    def lookup(self, name: str, **key) -> DataFrame:
        """The total of one key of report ``name``: one row when it has hits, none otherwise."""
        keys = self.reports[name]
        d = self.deltas(name)
        for k, v in key.items():
            d = d.where(F.col(k) == F.lit(v).cast(keys[k]))
        return (d.groupBy(*keys).agg(F.sum(VALUE).cast("bigint").alias(VALUE))
                .where(F.col(VALUE) > 0))

    @staticmethod
    def merge_sketches(rows: DataFrame, keys: list[str], out: str) -> DataFrame:
        """Per key: the total count and the distinct estimate of the unioned HyperLogLog
        sketches, which stays right however the stream was cut into batches."""
        return rows.groupBy(*keys).agg(F.sum(VALUE).cast("bigint").alias(VALUE),
                                       F.hll_sketch_estimate(F.hll_union_agg(SKETCH, True)).alias(out))


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """A name for the stream behind ``checkpoint``, kept beside its state.

    Made once when the checkpoint is new and read back on every restart, so a resumed
    stream writes over its own earlier batches while a stream started afresh (a new
    checkpoint) gets a new name and cannot overwrite them."""
    marker = checkpoint.rstrip("/") + "_stream_id"
    try:
        return spark.read.text(marker).first()[0]
    except AnalysisException:
        pass
    spark.createDataFrame([(uuid.uuid4().hex,)], "value string").coalesce(1) \
        .write.mode("ignore").text(marker)
    return spark.read.text(marker).first()[0]
