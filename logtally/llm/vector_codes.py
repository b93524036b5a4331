"""Compact codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so every count, sum and distance is exact and the codes do not
depend on how the rows are spread over tasks. The nearest entry is found by equal-average
search: entries are sorted by the sum of their components, and the search goes outward from
the part's own sum. By the Cauchy-Schwarz inequality an entry's squared distance is at least
its squared gap in sums over the number of components, so a side ends once that is more than
the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Vectors searched at a time.
SLICE_ROWS = 4096


def whole_components(vector: Column, scale: int, bound: int) -> Column:
    """``floor(scale * x)`` of each component, held within ``bound`` so that sums of squares fit."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-bound), F.least(
        F.lit(bound), F.floor(x.cast("double") * scale))).cast("bigint"))


class Codebooks:
    """One codebook per part position: ``entries`` is indexed by part, entry and component."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        sums = entries.sum(axis=2)
        self.order = np.argsort(sums, axis=1, kind="stable")
        self.sums = np.take_along_axis(sums, self.order, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part of ``vectors`` and its squared distance; ties go to the lower number."""
        parts, size, width = self.entries.shape
        rows = vectors.reshape(-1, parts, width)
        own = rows.sum(axis=2)
        above = np.stack([np.searchsorted(self.sums[p], own[:, p]) for p in range(parts)], axis=1).reshape(-1)
        flat, own = rows.reshape(-1, width), own.reshape(-1)
        part = np.tile(np.arange(parts), len(rows))
        best = np.full(len(flat), (1 << 62) // width)
        entry = np.full(len(flat), size)
        sides = [(np.arange(len(flat)), above - 1, -1), (np.arange(len(flat)), above, 1)]
        while any(len(active) for active, _, _ in sides):
            for i, (active, at, step) in enumerate(sides):
                inside = (at >= 0) & (at < size)
                active, at = active[inside], at[inside]
                gap = self.sums[part[active], at] - own[active]
                near = gap * gap <= best[active] * width
                active, at = active[near], at[near]
                number = self.order[part[active], at]
                distance = ((self.entries[part[active], number] - flat[active]) ** 2).sum(axis=1)
                better = (distance < best[active]) | (distance == best[active]) & (number < entry[active])
                best[active[better]], entry[active[better]] = distance[better], number[better]
                sides[i] = (active, at + step, step)
        return entry.reshape(-1, parts), best.reshape(-1, parts)


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, length)


def _sums(books: Codebooks):
    """Counts and sums of the parts nearest to each entry: one bounded block of rows per partition."""
    parts, size, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * size, np.int64), np.zeros((parts * size, width), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                vectors = _matrix(batch.column(0).slice(at, SLICE_ROWS), parts * width)
                place = (books.nearest(vectors)[0] + np.arange(parts) * size).reshape(-1)
                counts += np.bincount(place, minlength=len(counts))
                np.add.at(sums, place, vectors.reshape(-1, width))
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), pa.ListArray.from_arrays(
            np.arange(0, len(used) * width + 1, width, dtype=np.int32), sums[used].reshape(-1))],
            names=["place", "n", "sums"])
    return run


def fit_codebooks(vectors: DataFrame, length: int, parts: int, entries: int, rounds: int) -> Codebooks | None:
    """Start from the ``entries`` smallest vec_ids and move each entry to the mean of its parts, rounded down.

    ``vectors`` has vec_id and whole ``components``. An entry without parts stays. None where
    no vector has a vec_id.
    """
    first = (vectors.where("vec_id is not null").orderBy("vec_id", "components").limit(entries)
             .select("components").collect())
    if not first:
        return None
    width = length // parts
    found = np.array([r["components"] for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        moved = (vectors.select("components").mapInArrow(_sums(Codebooks(found)), "place bigint, n bigint, sums array<bigint>")
                 .groupBy("place").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}")
                                                                for i in range(width)]).toPandas())
        if len(moved):
            means = moved[[f"s{i}" for i in range(width)]].to_numpy(np.int64) // moved[["n"]].to_numpy(np.int64)
            found.reshape(-1, width)[moved["place"].to_numpy(np.int64)] = means
    return Codebooks(found)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, Codebooks | None]:
    """Codes of ``vectors`` (vec_id, embedding, label) and the codebooks they refer to.

    The codes have vec_id, label, code (an entry number per part) and error (the squared
    distance from the entries). A vector that is null or holds null or non-finite components
    has no code, and neither has one whose length is not the most common length that ``parts``
    divides. Components beyond ``2**28 / (scale * components of a part)`` count as that bound,
    which keeps errors within a bigint. Repeated rows and rows without a vec_id have codes like
    any other, but only rows with one can start a codebook.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    finite = vectors.where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    lengths = (finite.where((F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
               .groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").head(1))
    schema = "vec_id bigint, label string, code array<int>, error bigint"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema), None
    length = lengths[0]["length"]
    whole = finite.where(F.size("embedding") == length).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"),
        whole_components(F.col("embedding"), scale, (1 << 28) // (length // parts)).alias("components"))
    books = fit_codebooks(whole, length, parts, entries, rounds)
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema), None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                entry, distance = books.nearest(_matrix(part.column(2), length))
                codes = pa.ListArray.from_arrays(np.arange(0, entry.size + 1, parts, dtype=np.int32),
                                                 entry.reshape(-1).astype(np.int32))
                yield pa.record_batch([part.column(0), part.column(1), codes, pa.array(distance.sum(axis=1))],
                                      names=["vec_id", "label", "code", "error"])
    return whole.mapInArrow(run, schema), books
