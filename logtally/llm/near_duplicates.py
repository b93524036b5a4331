"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

A document is the set of its distinct word shingles. Two documents are linked when their
sets' Jaccard similarity reaches a whole percentage, confirmed on the full sets; linked
documents form groups. Signatures only propose pairs: with 25 bands of 5 values a pair at
85% is missed once in two million, one at 80% once in twenty thousand.

Large groups cost no more per document than small ones. Documents with equal sets are one
class. Within a band's bucket every class is compared with one pivot, the class that meets
most others, which joins most of a group in one step. Only classes left in different
groups are then compared with each other, and only where their distances to the pivot
allow a link (the Jaccard distance obeys the triangle inequality) and where neither a
sketch of their signatures nor the parity bits of their sets rule it out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from logtally.llm.tables import connected_components, stored
from logtally.llm.word_hashes import BASE, mix, shingle_sets, slices, text_bytes

BANDS, ROWS = 25, 5
SLOTS = BANDS * ROWS
PLANES = 4
PARITY_WORDS = 8
UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def super_minhash(hashes: np.ndarray, offsets: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of sets of hashes, one row of ``slots`` values per set.

    Every element deals the ranks 0, 1, 2, ... to the slots in its own random order, each
    with a random fraction; a slot keeps the least value it is dealt. The ranks are dealt
    level by level to all sets at once, and a set stops as soon as no slot can improve.
    An empty set keeps unset slots.
    """
    sets = len(offsets) - 1
    signature = np.full((sets, slots), UNSET, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    elements, order = hashes, None
    for level in range(slots):
        draw = mix(elements + np.uint64((level + 1) * BASE % (1 << 64)))
        pick = level + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - level)) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, level]
        np.minimum.at(signature.reshape(-1), owner * slots + slot,
                      (np.uint64(level) << np.uint64(32)) | (draw >> np.uint64(32)))
        open_sets = signature.max(axis=1) >= np.uint64((level + 1) << 32)
        going = open_sets[owner]
        if not going.any():
            break
        if order is None:
            elements, owner, pick = elements[going], owner[going], pick[going]
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
            order[np.arange(len(elements)), pick] = 0
        elif going.mean() < 0.7:
            elements, owner, order = elements[going], owner[going], order[going]
    return signature


def sketches(signature: np.ndarray) -> np.ndarray:
    """The lowest ``PLANES`` bits of every signature value, as two bigints per bit."""
    bits = np.zeros((len(signature), PLANES, 128), np.uint8)
    for plane in range(PLANES):
        bits[:, plane, :signature.shape[1]] = (signature >> np.uint64(plane)) & np.uint64(1)
    return np.packbits(bits, axis=2).reshape(-1).view(np.int64)


def unlike_slots(a: str, b: str) -> Column:
    """How many signature values differ for certain, from the sketches in columns ``a`` and ``b``."""
    halves = [" | ".join(f"({a}[{2 * plane + half}] ^ {b}[{2 * plane + half}])" for plane in range(PLANES))
              for half in (0, 1)]
    return F.expr(" + ".join(f"bit_count({half})" for half in halves))


def parity_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether an odd number of each set's hashes falls on each of 512 bits, as ``PARITY_WORDS`` bigints a set.

    Two sets differ in at least as many elements as their parity bits differ in places.
    """
    bits = np.zeros((len(offsets) - 1) * PARITY_WORDS, np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    word = (hashes >> np.uint64(6)) % np.uint64(PARITY_WORDS)
    np.bitwise_xor.at(bits, owner * PARITY_WORDS + word.astype(np.int64), np.uint64(1) << (hashes & np.uint64(63)))
    return bits.view(np.int64)


def least_difference(a: str, b: str) -> Column:
    """A number of elements by which two sets differ at least, from the parity bits in columns ``a`` and ``b``."""
    return F.expr(" + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(PARITY_WORDS)))


def _bigint_lists(values: np.ndarray, size: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, size, dtype=np.int32), values)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array([pow(BASE, 2 * i + 3, 1 << 64) for i in range(ROWS)], np.uint64)
        for batch in slices(batches):
            sets, at = shingle_sets(*text_bytes(batch.column(1)), words)
            signature = super_minhash(sets, at)
            keys = mix((signature.reshape(-1, BANDS, ROWS) * weights).sum(axis=2, dtype=np.uint64)
                       + np.arange(BANDS, dtype=np.uint64))
            digests = [hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest() for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch([batch.column(0), pa.array(np.diff(at)), pa.array(digests, pa.binary()),
                                   _bigint_lists(keys.reshape(-1).view(np.int64), BANDS),
                                   _bigint_lists(sketches(signature), 2 * PLANES),
                                   _bigint_lists(parity_bits(sets, at), PARITY_WORDS)],
                                  names=["doc_id", "n_shingles", "digest", "bands", "sketch", "parity"])
    return run


def _similarities(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for batch in slices(iter([large]), "text"):
                a, a_at = shingle_sets(*text_bytes(batch.column(2)), words)
                b, b_at = shingle_sets(*text_bytes(batch.column(3)), words)
                shared = [len(np.intersect1d(a[a_at[i]:a_at[i + 1]], b[b_at[i]:b_at[i + 1]], assume_unique=True))
                          for i in range(batch.num_rows)]
                shared = np.array(shared, np.int64)
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array(shared),
                                       pa.array(np.diff(a_at) + np.diff(b_at) - shared)],
                                      names=["a", "b", "shared", "total"])
    return run


def _compare(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Sizes of the intersection and union of the shingle sets of each pair (a, b)."""
    left = texts.select(F.col("doc_id").alias("a"), "text")
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text", "other")
            .mapInArrow(_similarities(words), "a bigint, b bigint, shared bigint, total bigint"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id bigint, text) linked at ``percent`` % similarity.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept (true for that one). Words are runs of bytes
    other than white space, A-Z in lower case. A text with fewer than ``words`` words is
    one shingle; a null or empty text, or one of white space alone, has none and links
    with nothing. Rows with a null doc_id are returned as their own, not kept apart:
    their component_id is null and kept is true. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(words),
                                     "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, "
                                     "sketch array<bigint>, parity array<bigint>"),
                    "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    classes = stored(known.groupBy("digest").agg(F.min("doc_id").alias("class_id")), "classes")
    first = known.join(classes.withColumnRenamed("class_id", "doc_id"), ["digest", "doc_id"], "left_semi")

    members = first.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id"),
                           F.col("n_shingles").alias("n")).distinct()
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(members.join(shared, "band"), "buckets")
    met = buckets.groupBy("id").agg(F.sum("size").alias("met"))
    pivots = (buckets.select("band", "id").join(met, "id").groupBy("band")
              .agg(F.max(F.struct("met", (-F.col("id")).alias("minus_id"))).alias("best"))
              .select("band", (-F.col("best.minus_id")).alias("pivot")))
    buckets = stored(buckets.select("band", "id", "n").join(pivots, "band"), "pivoted")
    stars = buckets.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    compared = stored(_compare(stars, texts, words), "compared")
    linked = F.expr(f"100 * shared >= {int(percent)} * total")
    groups = connected_components(compared.where(linked).select("a", "b"))

    distance = compared.select(F.col("a").alias("id"), F.col("b").alias("pivot"),
                               (1 - F.col("shared") / F.col("total")).alias("distance"))
    unsettled = buckets.join(compared.where(~linked).select(F.col("a").alias("id"), F.col("b").alias("pivot")),
                             ["id", "pivot"], "left_semi").select("band").distinct()
    placed = (buckets.join(unsettled, "band").join(distance, ["id", "pivot"], "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("band", "id", "n", F.coalesce("distance", F.lit(0.0)).alias("distance"),
                      F.coalesce("component_id", "id").alias("component"))
              .join(first.select(F.col("doc_id").alias("id"), "sketch", "parity").dropDuplicates(["id"]), "id"))
    placed = stored(placed, "placed")
    # Values that differ at the least similarity, and four and a half standard deviations more.
    expected = (100 - percent) / 100 * (1 - 2 ** -PLANES)
    most_unlike = SLOTS * expected + 4.5 * math.sqrt(SLOTS * expected * (1 - expected))
    reach = (100 - percent) / 100 + 1e-9
    far = placed.where(F.col("distance") > reach).select(
        "band", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("distance").alias("d_a"),
        F.col("component").alias("c_a"), F.col("sketch").alias("sketch_a"), F.col("parity").alias("parity_a"))
    rest = far.join(placed, "band").where(
        (F.col("c_a") != F.col("component")) & ((F.col("distance") <= reach) | (F.col("a") < F.col("id")))
        & (F.abs(F.col("d_a") - F.col("distance")) <= reach)
        & (100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")) & (F.col("distance") > 0)
        & ((100 + percent) * least_difference("parity", "parity_a") <= (100 - percent) * (F.col("n") + F.col("n_a")))
        & (unlike_slots("sketch", "sketch_a") <= most_unlike)
    ).select("a", F.col("id").alias("b")).distinct()
    more = stored(_compare(rest, texts, words).where(linked), "compared")
    if not more.isEmpty():
        groups = connected_components(compared.where(linked).select("a", "b").union(more.select("a", "b")))
    roots = (classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select("digest", F.coalesce("component_id", "class_id").alias("component_id")))
    return (signed.join(roots, (signed["digest"] == roots["digest"]) & signed["doc_id"].isNotNull(), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
