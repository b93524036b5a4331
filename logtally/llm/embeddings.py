"""Near-duplicate vectors by exact cosine, compared tile by tile in principal-component order.

Vectors are turned so that their leading coordinates carry most of their variance. A pair's
product is accumulated over the leading coordinates first; what the rest can add is bounded
by the norms of the two suffixes, so most pairs stop early. Tiles cover ranges of the first
coordinate, and tiles too far apart to hold a link are never brought together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logtally.llm.tables import connected_components, stored

TILE_ROWS = 8192
STRIPE_ROWS = 512
STEP = 16


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of unit length, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal axes by falling variance of the unit vectors, from products summed by Spark."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch.column(0), size)
            total += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(size * size)), pa.array(total.reshape(-1))], names=["cell", "value"])

    cells = (vectors.select("embedding").mapInArrow(products, "cell bigint, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(size * size)
    total[cells["cell"]] = cells["value"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1].copy()


def close_pairs(a: np.ndarray, b: np.ndarray, turned_a: np.ndarray, turned_b: np.ndarray,
                threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of ``a`` and ``b`` with cosine of at least ``threshold``, a stripe of ``a`` at a time."""
    size, slack = a.shape[1], 1e-4
    single_a, single_b = turned_a.astype(np.float32), turned_b.astype(np.float32)
    rest_a, rest_b = (np.sqrt(np.maximum(1 - np.cumsum(m ** 2, axis=1), 0)) for m in (turned_a, turned_b))
    for at in range(0, len(a), STRIPE_ROWS):
        rows = slice(at, at + STRIPE_ROWS)
        lead = min(STEP, size)
        products = single_a[rows, :lead] @ single_b[:, :lead].T
        bound = np.outer(rest_a[rows, lead - 1].astype(np.float32), rest_b[:, lead - 1].astype(np.float32))
        i, j = np.nonzero(products + bound >= threshold - slack)
        sums = products[i, j].astype(np.float64)
        i += at
        for lead in range(STEP, size, STEP):
            end = min(lead + STEP, size)
            sums += np.einsum("ij,ij->i", single_a[i, lead:end], single_b[j, lead:end])
            live = sums + rest_a[i, end - 1] * rest_b[j, end - 1] >= threshold - slack
            i, j, sums = i[live], j[live], sums[live]
        unsure = np.abs(sums - threshold) <= slack
        sums[unsure] = np.einsum("ij,ij->i", a[i[unsure]], b[j[unsure]])
        linked = sums >= threshold
        yield i[linked], j[linked]


def _merge(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Union the sets of i and j in ``parent``, where every entry points at its root."""
    while len(i):
        a, b = parent[i], parent[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def _compare_tiles(size: int, axes: np.ndarray, threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies = (table[c].to_numpy() for c in ("class_id", "copies"))
        order = np.argsort(ids)
        ids, copies, side = ids[order], copies[order], table["second"].to_numpy()[order]
        rows = _matrix(table["embedding"], size)[order]
        turned = rows @ axes
        left = np.flatnonzero(~side)
        right = np.flatnonzero(side) if side.any() else left
        parent, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for i, j in close_pairs(rows[left], rows[right], turned[left], turned[right], threshold):
            i, j = left[i], right[j]
            if right is left:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
            links += np.bincount(j, copies[i], len(ids)).astype(np.int64)
            _merge(parent, i, j)
        found = np.flatnonzero(links)
        return pa.table({"class_id": ids[found], "links": links[found], "root": ids[parent[found]]})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link vectors of ``vectors`` (vec_id, embedding) whose cosine is at least ``threshold``.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable) and kept (true for that one). Equal
    vectors are compared once and counted as often as they occur. A vector that is null,
    empty, zero, or holds a null or a number that is not finite links with nothing; vectors
    of different length are not compared. Every pair of tiles is one bounded task.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    sound = F.coalesce(~odd & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    classes = stored(rows.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("class_id"),
                                                                F.count("*").alias("copies")), "vectors")
    found = None
    for row in classes.select(F.size("embedding").alias("size")).groupBy("size").count().collect():
        part = _links_of_size(classes.where(F.size("embedding") == row["size"]), row["size"], row["count"], threshold)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = stored(found, "vector_links")
    groups = connected_components(found.select("class_id", "root"))
    linked = (classes.join(found.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
              .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "class_id").alias("component_id")))
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                      F.col("vec_id").alias("component_id"))
    return (rows.where(sound).join(linked, "embedding").select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _links_of_size(classes: DataFrame, size: int, count: int, threshold: float) -> DataFrame:
    axes = principal_axes(classes, size)
    first = F.aggregate(F.zip_with("embedding", F.array(*[F.lit(float(x)) for x in axes[:, 0]]), lambda a, b: a * b),
                        F.lit(0.0), lambda s, x: s + x) / F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    placed = classes.withColumn("first", first)
    tiles = max(1, math.ceil(count / min(TILE_ROWS, max(256, (1 << 23) // size))))
    cuts = placed.approxQuantile("first", [i / tiles for i in range(1, tiles)], 0.1 / tiles) if tiles > 1 else []
    edges = [-1.0, *cuts, 1.0]
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    tile = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < F.col("first"))) if cuts else F.lit(0)
    partners = F.filter(F.sequence(F.lit(0), F.lit(tiles - 1)), lambda t: (
        F.get(F.array(*[F.lit(e) for e in edges[:-1]]), F.least(t, F.col("tile")) + F.abs(t - F.col("tile")))
        - F.get(F.array(*[F.lit(e) for e in edges[1:]]), F.least(t, F.col("tile"))) <= reach))
    dealt = (placed.withColumn("tile", tile).withColumn("partner", F.explode(partners))
             .select(F.least("tile", "partner").alias("low"), F.greatest("tile", "partner").alias("high"),
                     (F.col("tile") > F.col("partner")).alias("second"), "class_id", "copies", "embedding"))
    return dealt.groupBy("low", "high").applyInArrow(_compare_tiles(size, axes, threshold),
                                                     "class_id bigint, links bigint, root bigint")
