"""What a stream remembers from one batch to the next, kept as a small table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException


class BatchMemory:
    """Rows that batch n leaves for batch n + 1.

    Batches take turns writing two folders. A batch that runs again after a failure still
    finds what the batch before it left, replaces only what it wrote itself, and so comes to
    the same result; the memory never holds more than two batches' rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _all(self, slot: int) -> DataFrame | None:
        """The rows of one folder, or None where no batch has written it."""
        try:
            return self.spark.read.schema(self.schema + ", _batch bigint").parquet(f"{self.path}/slot={slot}")
        except AnalysisException:
            return None

    def _read(self, batch_id: int) -> DataFrame | None:
        rows = self._all(batch_id % 2)
        return None if rows is None else rows.where(F.col("_batch") == batch_id).drop("_batch")

    def before(self, batch_id: int) -> DataFrame | None:
        """What the batch before ``batch_id`` left, or None for the first batch."""
        return self._read(batch_id - 1) if batch_id > 0 else None

    def latest(self) -> DataFrame | None:
        """What the last batch left, or None where no batch has run."""
        found = [(last, rows) for slot in (0, 1) if (rows := self._all(slot)) is not None
                 and (last := rows.agg(F.max("_batch")).first()[0]) is not None]
        return max(found, key=lambda f: f[0])[1].drop("_batch") if found else None

    def keep(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Leave ``rows`` for the batch after ``batch_id``; return them as written."""
        rows.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.path}/slot={batch_id % 2}")
        return self._read(batch_id)
