"""Language identification: text, declared language, address suffix and host, fused by Bayes' rule.

The text gives a likelihood per language from hashed three-byte sequences. The other
evidence is weighed by how it goes with the texts themselves: how often pages of a
language declare each markup language, or lie under each suffix, and which languages a
host's pages hold. A host's prior leans on its suffix's, and that on the whole
collection's, the more the fewer pages the host has. All counts are grouped aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from logtally.llm.tables import stored
from logtally.llm.word_hashes import LOWERED, slices, text_bytes

BUCKETS = 1 << 16
UNKNOWN = "und"


def _buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each position, letters in lower case.

    ASCII digits and signs count as spaces, so numbers and mark-up carry no evidence.
    """
    code = LOWERED[data].astype(np.uint32)
    code[(code < 97) | ((code > 122) & (code < 128))] = 32
    three = code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:]
    silent = three == 0x202020
    return np.where(silent, BUCKETS, (three * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def _count(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + 1), np.int64)
        at = {language: i for i, language in enumerate(languages)}
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column(1))
            for language, a, b in zip(batch.column(0).to_pylist(), offsets[:-1], offsets[1:]):
                if b - a > 2:
                    counts[at[language]] += np.bincount(_buckets(data[a:b]), minlength=BUCKETS + 1)
        counts = counts[:, :BUCKETS]
        which, bucket = np.nonzero(counts)
        yield pa.record_batch([pa.array(which), pa.array(bucket), pa.array(counts[which, bucket])],
                              names=["language", "bucket", "n"])
    return run


class LanguageModel:
    """Log probabilities of the hashed sequences under each language."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table

    @classmethod
    def fit(cls, labelled: DataFrame, sample: int = 20_000, max_languages: int = 200) -> LanguageModel:
        """Count sequences in at most about ``sample`` rows of ``labelled`` (text, lang).

        The ``max_languages`` most frequent labels are learned; rows without one are left out.
        """
        rows = labelled.where("lang is not null and text is not null").select("lang", "text")
        sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
        languages = sorted(r["lang"] for r in sizes)
        share = sample / max(1, len(sizes))
        wanted = {r["lang"]: min(1.0, share / r["count"]) for r in sizes}
        counts = np.full((len(languages), BUCKETS), 0.05)
        if languages:
            found = (rows.where(F.col("lang").isin(languages)).sampleBy("lang", wanted, seed=5)
                     .mapInArrow(_count(languages), "language bigint, bucket bigint, n bigint")
                     .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
            counts[found["language"], found["bucket"]] += found["n"]
        return cls(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean log probability per sequence and language, and the number of sequences, per text."""
        data, offsets = text_bytes(texts)
        table = np.concatenate([self.table.T, np.zeros((1, len(self.languages)), np.float32)])
        scores, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            if b - a > 2:
                seen = np.bincount(_buckets(data[a:b]), minlength=BUCKETS + 1) if b - a > BUCKETS else None
                where = _buckets(data[a:b]) if seen is None else None
                counts[i] = (where < BUCKETS).sum() if seen is None else seen[:BUCKETS].sum()
                total = table[where].sum(axis=0) if seen is None else seen @ table
                scores[i] = total / max(1, counts[i])
        return scores, counts


def _score(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, counts = model.scores(batch.column(4))
            lists = pa.ListArray.from_arrays(np.arange(0, scores.size + 1, max(1, scores.shape[1]), dtype=np.int32),
                                             scores.reshape(-1))
            yield pa.record_batch([*[batch.column(i) for i in range(4)], lists, pa.array(counts)],
                                  names=["id", "declared", "suffix", "host", "scores", "sequences"])
    return run


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def identify_languages(rows: DataFrame, model: LanguageModel, evidence: float = 60.0,
                       least_sequences: int = 3, strength: float = 20.0) -> DataFrame:
    """The language of each row of ``rows`` (id, text, declared, suffix, host; any but id may be null).

    Returns id, language, probability (of that language), text_language (by the text
    alone) and sequences. Neighbouring sequences depend on each other, so a text counts as
    at most ``evidence`` independent ones. ``strength`` is the number of pages at which a
    host's own counts weigh as much as the prior above it. A text with fewer than
    ``least_sequences`` sequences of letters, null and empty ones included, has the
    language ``und`` with probability 0. Rows are neither merged nor dropped.
    """
    n = len(model.languages)
    if not n:
        return rows.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"),
                           F.lit(UNKNOWN).alias("text_language"), F.lit(0).cast("long").alias("sequences"))
    strings = [F.coalesce(F.lower(F.col(c).cast("string")), F.lit("")).alias(c) for c in ("declared", "suffix", "host")]
    scored = rows.select(F.col("id").cast("long").alias("id"), *strings, F.col("text").cast("string").alias("text"))
    scored = stored(scored.mapInArrow(_score(model), "id bigint, declared string, suffix string, host string, "
                                      "scores array<double>, sequences bigint"), "languages")
    scored = scored.withColumn("best", F.array_position("scores", F.array_max("scores")).cast("int") - 1)
    known = scored.where(F.col("sequences") >= least_sequences)

    def counts(*keys: str) -> DataFrame:
        """Rows of each language per key, as one array."""
        sums = [F.sum((F.col("best") == i).cast("double")) for i in range(n)]
        return known.groupBy(*keys).agg(F.array(*sums).alias("_".join(["n", *keys])))

    whole = known.agg(F.array(*[F.coalesce(F.sum((F.col("best") == i).cast("double")), F.lit(0.0)) for i in range(n)])
                      .alias("n_all")).first()["n_all"]
    everywhere = F.array(*[F.lit((c + 1.0) / (sum(whole) + n)) for c in whole])
    totals = F.array(*[F.lit(c + 1.0) for c in whole])
    zeros = F.array(*[F.lit(0.0)] * n)

    def leaning(own: Column, above: Column) -> Column:
        """Shares of ``own`` smoothed towards ``above``."""
        size = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, above, lambda c, p: (c + strength * p) / (size + strength))

    joined = scored.join(counts("declared"), "declared", "left").join(counts("suffix"), "suffix", "left") \
        .join(counts("suffix", "host"), ["suffix", "host"], "left")
    prior = leaning(F.coalesce("n_suffix_host", zeros), leaning(F.coalesce("n_suffix", zeros), everywhere))
    declares = F.when(F.col("declared") == "", F.transform(zeros, lambda _: F.lit(0.0))).otherwise(
        F.zip_with(F.coalesce("n_declared", zeros), totals, lambda c, t: F.log((c + 0.5) / (t + 1.0))))
    text = F.transform("scores", lambda s: s * F.least(F.col("sequences").cast("double"), F.lit(evidence)))
    logs = F.zip_with(F.zip_with(text, declares, lambda a, b: a + b), prior, lambda a, p: a + F.log(p))
    fused = joined.select("id", "sequences", "best", logs.alias("logs")).withColumn("top", F.array_max("logs"))
    names = F.array(*[F.lit(x) for x in model.languages])
    enough = F.col("sequences") >= least_sequences
    mass = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    return fused.select(
        "id", F.when(enough, F.get(names, F.array_position("logs", F.col("top")).cast("int") - 1))
        .otherwise(UNKNOWN).alias("language"), F.when(enough, 1 / mass).otherwise(0.0).alias("probability"),
        F.when(enough, F.get(names, F.col("best"))).otherwise(UNKNOWN).alias("text_language"), "sequences")
