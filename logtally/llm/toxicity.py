"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Every coordinate has its own learning rate, and the L1 term keeps the weight of a feature at
exactly zero until the labels give it reason enough, so the model is a short list of
weights that travels with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logtally.llm.word_hashes import BASE, LETTERS_ONLY, mix, slices, text_bytes, word_hashes

BITS = 20
#: The bias of a model that has seen no labels.
NO_EVIDENCE = -30.0


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, word pairs and pairs around one word: features, their texts, number of texts' words."""
    hashes, at = word_hashes(*text_bytes(texts), LETTERS_ONLY)
    row = np.repeat(np.arange(len(texts)), np.diff(at))
    found, owner = [hashes], [row]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        found.append(mix(hashes[:-gap] * np.uint64(BASE) + hashes[gap:] + np.uint64(gap))[same])
        owner.append(row[gap:][same])
    features = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
    return features, np.concatenate(owner), np.diff(at)


class ToxicityModel:
    """Sparse weights: sorted feature numbers, their weights, and a bias."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, sample: int = 20_000, rounds: int = 2, alpha: float = 1.0,
            beta: float = 1.0, l1: float = 8.0, l2: float = 0.1) -> ToxicityModel:
        """Learn from at most about ``sample`` of ``labels`` (doc_id, label 0 or 1), in one task.

        The labels are drawn by a hash of their doc_id before their texts are read from ``docs``
        (doc_id, text), so only the drawn texts are moved. Rows without a doc_id, label or text
        are left out, and a document with both labels counts as 1. With one class only, every
        text gets that class's share; without any labels nothing is known to be toxic and
        every score is close to 0.
        """
        known = (labels.where("doc_id is not null and label is not null")
                 .groupBy("doc_id").agg(F.max(F.col("label").cast("int")).alias("label")))
        share = min(1.0, sample / max(1, known.count()))
        drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
        part = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text")) \
            .join(F.broadcast(drawn), "doc_id").select("text", "label")
        learned = (part.repartition(1).mapInArrow(_learn(rounds, alpha, beta, l1, l2), "feature bigint, weight double")
                   .toPandas().sort_values("feature"))
        bias = learned.loc[learned["feature"] < 0, "weight"].sum() if len(learned) else NO_EVIDENCE
        learned = learned[learned["feature"] >= 0]
        return cls(learned["feature"].to_numpy(), learned["weight"].to_numpy(), float(bias))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text; a feature counts once per text."""
        table = np.zeros(1 << BITS, np.float32)
        table[self.features] = self.weights
        features, owner, _ = text_features(texts)
        live = table[features] != 0
        pairs = np.unique(owner[live] << BITS | features[live])
        sums = np.bincount(pairs >> BITS, table[pairs & ((1 << BITS) - 1)], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def _learn(rounds: int, alpha: float, beta: float, l1: float, l2: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples: list[tuple[np.ndarray, float]] = []
        for batch in slices(batches):
            features, owner, _ = text_features(batch.column(0))
            pairs = np.unique(owner << BITS | features)
            cuts = np.searchsorted(pairs >> BITS, np.arange(batch.num_rows + 1))
            examples += [((pairs[a:b] & ((1 << BITS) - 1)).astype(np.int32), float(y))
                         for a, b, y in zip(cuts[:-1], cuts[1:], batch.column(1).to_pylist())]
        if not examples:
            return
        size = 1 << BITS
        z, n = np.zeros(size + 1), np.zeros(size + 1)

        def weights(at: np.ndarray) -> np.ndarray:
            shrink = np.where(at == size, 0.0, l1)
            pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - shrink, 0)
            return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

        for epoch in range(rounds):
            for i in np.random.default_rng(epoch).permutation(len(examples)):
                features, label = examples[i]
                at = np.append(features, size)
                w = weights(at)
                gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
                rate = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
                z[at] += gradient - rate * w
                n[at] += gradient ** 2
        w = weights(np.arange(size + 1))
        used = np.flatnonzero(w[:size])
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(w[used], w[size]))],
                              names=["feature", "weight"])
    return run


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text): doc_id, score from 0 to 1.

    A null or empty text gets the score of a text without evidence. Rows are neither merged
    nor dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column(0), pa.array(model.scores(batch.column(1)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id bigint, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Learn from three quarters of the labelled documents, score all, and mark the rest as held out."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = ToxicityModel.fit(docs, labels.where(~fold).select("doc_id", F.col("toxic").alias("label")))
    return toxicity_scores(docs, model).select(
        "doc_id", fold.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
