"""Per-batch callbacks: user code that receives each batch's sorted results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

# handler(batch_time, batch_id, {report name: sorted DataFrame})
BatchHandler = Callable[[datetime, int, Mapping[str, DataFrame]], None]


def print_batch(limit: int | None = None) -> BatchHandler:
    """A handler that prints each report (its first ``limit`` rows, if given) with the batch time."""
    def handle(batch_time: datetime, batch_id: int, results: Mapping[str, DataFrame]) -> None:
        for name, df in results.items():
            rows = df if limit is None else df.limit(limit)
            print(f"-- {name} at {batch_time.isoformat()} (batch {batch_id})")
            for r in rows.toLocalIterator():
                print("   ", ", ".join(str(v) for v in r))
    return handle
