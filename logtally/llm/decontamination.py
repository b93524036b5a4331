"""Find benchmark items in documents, paraphrased ones included, by latent semantic retrieval.

Texts are cut into overlapping passages of words. A distributed randomised singular value
decomposition of the passages' TF-IDF matrix, the benchmark's own included, gives a latent
space in which passages and items are compared by cosine. A space of few dimensions blurs
short items among thousands, so passages are also looked up by each item's rarest words: as
many as a match cannot do without. Every passage found either way is then checked in its
document: the longest common subsequence of words must cover most of the item within a span
not much longer than it, and so must that of the item's answer, its last words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logtally.llm.tables import stored
from logtally.llm.word_hashes import LETTERS_ONLY, slices, text_bytes, word_hashes

FEATURES = 1 << 14
STEP = 16
ITEMS_PER_BLOCK = 4096
TOP_BITS = np.uint64(0x8080808080808080)
TASKS_PER_CORE = 4


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(50)).astype(np.int64)


def _pieces(offsets: np.ndarray, size: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """Rows cut into pieces of ``size`` words: each piece's first word, and its row."""
    starts = [np.arange(a, b, size) for a, b in zip(offsets[:-1], offsets[1:])]
    return (np.concatenate(starts) if starts else np.zeros(0, np.int64)), \
        np.repeat(np.arange(len(starts)), [len(s) for s in starts])


def _sums_of_pieces(vectors: np.ndarray, features: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Add up the ``vectors`` of the words of each piece of up to ``size`` words, place by place.

    Pieces stand in order of their length meanwhile, so those with a word at a place come first."""
    sizes = np.diff(np.append(first, len(features)))
    order = np.argsort(-sizes, kind="stable")
    first, longer = first[order], np.searchsorted(-sizes[order], -np.arange(size))
    sums, part = np.zeros((len(first), vectors.shape[1]), vectors.dtype), np.empty((len(first), vectors.shape[1]), vectors.dtype)
    for place, n in enumerate(longer.tolist()):
        np.take(vectors, features[first[:n] + place], axis=0, out=part[:n], mode="clip")
        sums[:n] += part[:n]
    part[order] = sums
    return part


def _passages(vectors: np.ndarray, features: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the ``vectors`` of words over passages of two neighbouring pieces.

    Returns the sums, each passage's row and its first word. Passages overlap by one piece.
    """
    first, row = _pieces(offsets)
    sums = _sums_of_pieces(vectors, features, first, STEP)
    follows = np.concatenate([row[1:] == row[:-1], [False]])[:len(row)]
    sums[:-1] += sums[1:] * follows[:-1, None]
    return sums, row, first


class LatentSpace:
    """IDF weights and the leading right singular vectors of the passages' TF-IDF matrix."""

    def __init__(self, idf: np.ndarray, vectors: np.ndarray):
        self.idf, self.words = idf, (vectors * idf[:, None]).astype(np.float32)

    @classmethod
    def fit(cls, texts: DataFrame, rank: int = 64, rounds: int = 2, seed: int = 3) -> LatentSpace:
        """Decompose the passages of ``texts`` (text, weight) by randomised subspace iteration.

        A text's weight is shared by its passages. Each round multiplies the current vectors
        by A'A in one pass: every task sends one bounded block, and the blocks are added up by
        Spark. Partitions are merged into a few tasks per core first, so that the blocks grow
        with the cluster and not with the number of partitions.
        """
        texts = texts.coalesce(TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism)
        counts = (texts.mapInArrow(_passage_frequencies, "feature bigint, n bigint")
                  .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
        seen = np.zeros(FEATURES + 1)
        seen[counts["feature"]] = counts["n"]
        idf = np.log((1 + seen[FEATURES]) / (1 + seen[:FEATURES])) + 0.1
        vectors = np.random.default_rng(seed).standard_normal((FEATURES, rank)).astype(np.float32)
        for _ in range(rounds):
            parts = (texts.mapInArrow(_multiply(idf.astype(np.float32), vectors), "feature bigint, value array<float>")
                     .groupBy("feature").agg(F.array(*[F.sum(F.get("value", F.lit(i))) for i in range(rank)])
                                             .alias("value")))
            moved = np.zeros((FEATURES, rank))
            for batch in parts.toArrow().to_batches():
                if batch.num_rows:
                    moved[batch.column(0).to_numpy()] = batch.column(1).flatten().to_numpy().reshape(-1, rank)
            vectors = np.linalg.qr(moved)[0].astype(np.float32)
        return cls(idf, vectors)


def _entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The passages of ``texts`` as a sparse matrix: passage, feature and count of each entry,
    in order of passages, and each passage's row."""
    hashes, at = word_hashes(*text_bytes(texts), LETTERS_ONLY)
    first, row = _pieces(at, 2 * STEP)
    passage = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(hashes))))
    entries, counts = np.unique(passage * FEATURES + _features(hashes), return_counts=True)
    return entries // FEATURES, entries % FEATURES, counts, row


def _passage_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages with each feature, and the number of all passages as that of feature FEATURES."""
    counts = np.zeros(FEATURES + 1, np.int64)
    for batch in slices(batches):
        _, features, _, row = _entries(batch.column(0))
        counts += np.bincount(features, minlength=FEATURES + 1)
        counts[FEATURES] += len(row)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["feature", "n"])


def _multiply(idf: np.ndarray, vectors: np.ndarray):
    rank, weighted = vectors.shape[1], vectors * idf[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved = np.zeros((rank, FEATURES))
        for batch in slices(batches):
            hashes, at = word_hashes(*text_bytes(batch.column(0)), LETTERS_ONLY)
            if not len(hashes):
                continue
            features = _features(hashes)
            first, row = _pieces(at, 2 * STEP)
            passage = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(hashes))))
            entries, counts = np.unique(passage * FEATURES + features, return_counts=True)
            norms = np.bincount(entries // FEATURES, (counts * idf[entries % FEATURES].astype(np.float64)) ** 2)
            weights = (batch.column(1).to_numpy() / np.maximum(1, np.bincount(row, minlength=batch.num_rows)))[row] / norms
            sums = _sums_of_pieces(weighted, features, first, 2 * STEP) * weights[:, None]
            of_words = np.empty(len(passage))
            for column, total in zip(np.ascontiguousarray(sums.T, np.float64), moved):
                np.take(column, passage, out=of_words, mode="clip")
                total += np.bincount(features, of_words, FEATURES)
        moved = (moved.T * idf[:, None]).astype(np.float32)
        used = np.flatnonzero(moved.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.ListArray.from_arrays(
            np.arange(0, len(used) * rank + 1, rank, dtype=np.int32), moved[used].reshape(-1))], names=["feature", "value"])
    return run


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences, with one bit per item word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in text.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def span_size(words: int) -> int:
    """The most words of a text among which an item of ``words`` words is looked for."""
    return words + max(4, words // 4)


def covers(item: np.ndarray, text: np.ndarray, share: float, answer: int) -> float:
    """The largest part of ``item`` found in order in a span of ``text`` about as long as the
    item, or 0 where that is under ``share`` or the item's last ``answer`` words are not there."""
    best = 0.0
    if len(np.intersect1d(item, text)) < len(np.unique(item)) - spared(len(item), share):
        return best
    size = span_size(len(item))
    for at in range(0, max(1, len(text) - size + max(2, len(item) // 8)), max(2, len(item) // 8)):
        span = text[at:at + size]
        found = common_words(item, span) / len(item)
        if found > best and found >= share and common_words(item[-answer:], span) >= 0.6 * min(answer, len(item)):
            best = found
    return best


def spared(words: int, share: float) -> int:
    """How many of an item's ``words`` words a text may lack and still hold ``share`` of them."""
    return next(n for n in range(words, -1, -1) if (words - n) / words >= share)


def holds(item: np.ndarray, text: np.ndarray) -> bool:
    """Whether ``text`` has the words of ``item`` one after the other."""
    return len(text) >= len(item) and bool(
        (np.lib.stride_tricks.sliding_window_view(text, len(item)) == item).all(axis=1).any())


class RareWords:
    """Looks up the places of texts that hold enough of an item's rarest words to match it.

    Where a match may lack k words of an item, it has at least m of any k + m. The rarest
    are taken, so few places are left to check, and none that matches is passed over.
    """

    def __init__(self, items: list[np.ndarray], rarity: np.ndarray, shares: list[float]):
        self.least = np.array([min(len(w) - spared(len(w), s), 2 + len(w) // 16) for w, s in zip(items, shares)])
        self.sizes = np.array([span_size(len(w)) for w in items])
        chosen = [np.unique(w[np.argsort(-rarity[_features(w)], kind="stable")[:spared(len(w), s) + m]])
                  for w, s, m in zip(items, shares, self.least)]
        words, owners = np.concatenate(chosen), np.repeat(np.arange(len(items)), [len(c) for c in chosen])
        order = np.argsort(words, kind="stable")
        self.owners = owners[order]
        self.words, self.first, self.counts = np.unique(words[order], return_index=True, return_counts=True)
        self.possible = np.zeros(1 << 20, bool)
        self.possible[self.words >> np.uint64(44)] = True

    def places(self, hashes: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, begin, end) of every stretch of ``hashes`` that may hold an item."""
        where = np.flatnonzero(self.possible[hashes >> np.uint64(44)])
        word = np.minimum(np.searchsorted(self.words, hashes[where]), len(self.words) - 1)
        same = self.words[word] == hashes[where]
        where, word = where[same], word[same]
        counts = self.counts[word]
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        item, where = self.owners[np.repeat(self.first[word], counts) + nth], np.repeat(where, counts)
        order = np.argsort(item, kind="stable")
        item, where = item[order], where[order]
        row = np.searchsorted(at, where, "right") - 1
        last = np.arange(len(item)) + self.least[item] - 1
        inside = np.flatnonzero(last < len(item))
        last = last[inside]
        enough = (item[last] == item[inside]) & (row[last] == row[inside]) \
            & (where[last] - where[inside] < self.sizes[item[inside]])
        inside, last = inside[enough], last[enough]
        item, row, size = item[inside], row[inside], self.sizes[item[inside]]
        begin, end = np.maximum(at[row], where[last] - size + 1), np.minimum(at[row + 1], where[inside] + size)
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (begin[1:] > end[:-1])
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(item))[:len(starts)] - 1
        return zip(row[starts].tolist(), item[starts].tolist(), begin[starts].tolist(), end[ends].tolist())


class ItemWords:
    """Rules out, many at a time, stretches of text without enough of an item's words close together.

    Words are told apart by 16 bits of their hash. That may take another word for one of the
    item's but never misses one, so no stretch that holds its item is ruled out. Eight items of
    about the same length are counted at once, each in a byte of a 64-bit number, whose top
    bit tells in the end whether there are enough.
    """

    def __init__(self, items: list[np.ndarray], shares: list[float]):
        self.words = [(w >> np.uint64(48)).astype(np.uint16) for w in items]
        order = np.argsort([len(w) for w in items], kind="stable").tolist()
        self.groups = []
        for group in (order[i:i + 8] for i in range(0, len(order), 8)):
            longest = max(span_size(len(items[i])) for i in group)
            span = min(longest, 127)
            # Of a span longer than seven bits can count, the rest may hold a word at every place.
            needed = [len(items[i]) - spared(len(items[i]), shares[i]) - (longest - span) for i in group]
            missing = sum(128 - min(max(n, 0), 128) << 8 * place for place, n in enumerate(needed))
            self.groups.append((group, span, np.uint64(missing)))

    def possible(self, hashes: np.ndarray, item: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which stretches ``hashes[begin:end]`` may hold as many words of ``item`` in a span as a match needs."""
        kept, words = np.zeros(len(item), bool), (hashes >> np.uint64(48)).astype(np.intp)
        order = np.argsort(item, kind="stable")
        first = np.searchsorted(item[order], np.arange(len(self.words) + 1))
        sums, counts = np.zeros(len(words) + 1, np.uint64), np.empty(len(words) + 1, np.uint64)
        wanted = np.zeros(1 << 16, np.uint64)
        for group, span, missing in self.groups:
            for place, number in enumerate(group):
                wanted[self.words[number]] |= np.uint64(1 << 8 * place)
            # The sums may overflow, as their difference over a span still comes out right.
            np.take(wanted, words, out=counts[1:], mode="clip")
            np.cumsum(counts[1:], out=sums[1:])
            span = min(span, len(words))
            found = np.subtract(sums[span:], sums[:len(sums) - span], out=counts[:len(sums) - span])
            found += missing
            found &= TOP_BITS
            hits = np.flatnonzero(found != 0)
            found = found[hits]
            for place, number in enumerate(group):
                wanted[self.words[number]] = 0
                part, top = order[first[number]:first[number + 1]], 128 << 8 * place
                if len(hits) and len(part):
                    places = np.append(hits[found & np.uint64(top) != 0], len(words))
                    # A span that reaches past the last word counts as the last whole one.
                    kept[part] = places[np.searchsorted(places, np.minimum(begin[part], len(words) - span))] < end[part]
        return kept


def _search(space: LatentSpace, items: list[tuple[int, np.ndarray]], cosine: float, share: float, answer: int,
            least_words: int):
    queries = np.stack([space.words[_features(words)].sum(axis=0) for _, words in items])
    queries = (queries / np.maximum(np.linalg.norm(queries, axis=1), 1e-9)[:, None]).T.astype(np.float32)
    shares = [share if len(words) >= least_words else 1.0 for _, words in items]
    rare = RareWords([words for _, words in items], space.idf, shares)
    wanted, lengths = ItemWords([words for _, words in items], shares), np.array([len(words) for _, words in items])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, at = word_hashes(*text_bytes(batch.column(1)), LETTERS_ONLY)
            features = _features(hashes)
            latent, row, first = _passages(space.words, features, at)
            close = latent @ queries >= cosine * np.linalg.norm(latent, axis=1)[:, None]
            found: dict[tuple[int, int], float] = {}
            passage, item = np.nonzero(close)
            text, size = row[passage], lengths[item]
            begin = np.maximum(at[text], first[passage] - size)
            end = np.minimum(at[text + 1], first[passage] + 2 * STEP + size)
            left = wanted.possible(hashes, item, begin, end)
            near = zip(*(column[left].tolist() for column in (text, item, begin, end)))
            for text, item, begin, end in chain(rare.places(hashes, at), near):
                words, key = items[item][1], (text, item)
                if found.get(key, 0.0) == 1.0:
                    continue
                if len(words) < least_words:
                    part = float(holds(words, hashes[begin:end]))
                else:
                    part = covers(words, hashes[begin:end], share, answer)
                if part:
                    found[key] = max(part, found.get(key, 0.0))
            ids = batch.column(0).to_pylist()
            yield pa.record_batch([pa.array([ids[r] for r, _ in found], pa.int64()),
                                   pa.array([items[i][0] for _, i in found], pa.int64()),
                                   pa.array(list(found.values()), pa.float64())],
                                  names=["doc_id", "item_id", "coverage"])
    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.7, share: float = 0.8,
                    answer: int = 5, least_words: int = 8) -> DataFrame:
    """Pairs (doc_id, item_id, coverage) where a document holds a benchmark item or a paraphrase.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``coverage`` is the part
    of the item's words found in order, at least ``share``. The space is fitted on all
    passages of the benchmark and the documents, and every passage is searched.
    Benchmarks of any size are searched in blocks of items. Items with fewer than
    ``least_words`` words must stand in a document word for word; leave out items too short
    to mean anything, as one word is found wherever it is used. Null and empty texts match
    nothing. Words are letters and digits, A-Z in lower case. A repeated item or document
    repeats its pairs once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = stored(benchmark.where("item_id is not null and text is not null")
                   .select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                   .dropDuplicates(["item_id"]).withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(1 << 30))),
                   "benchmark")
    n_items = items.count()
    empty = spark.createDataFrame([], "doc_id bigint, item_id bigint, coverage double")
    if not n_items:
        return empty
    each = 0.05 * min(1.0, 20_000 / max(1, texts.count()))
    space = LatentSpace.fit(items.select("text", F.lit(4.0).cast("float").alias("weight"))
                            .union(texts.select("text", F.lit(each).cast("float"))))
    blocks = -(-n_items // ITEMS_PER_BLOCK)
    found = empty
    for block in range(blocks):
        part = items.where(F.pmod("block", F.lit(blocks)) == block).select("item_id", "text").toArrow().combine_chunks()
        queries = []
        for batch in part.to_batches():
            hashes, at = word_hashes(*text_bytes(batch.column(1)), LETTERS_ONLY)
            queries += [(i, hashes[a:b]) for i, a, b in zip(batch.column(0).to_pylist(), at[:-1], at[1:])
                        if b > a]
        if queries:
            found = found.union(texts.mapInArrow(_search(space, queries, cosine, share, answer, least_words),
                                                 "doc_id bigint, item_id bigint, coverage double"))
    return found.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))
