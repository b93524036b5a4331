"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest dimension table, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def has_at_most(table: DataFrame, rows: int) -> bool:
    """Whether ``table`` has at most ``rows`` rows; no more than that are read to tell."""
    return table.limit(rows + 1).count() <= rows


def broadcast_if_bounded(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows.

    The row count is checked with a job over the (small) dimension; above the bound the
    table is returned unmarked, so Spark shuffles both sides and AQE splits skewed keys.
    """
    if has_at_most(dim, max_rows):
        return F.broadcast(dim)
    return dim
