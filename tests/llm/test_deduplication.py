"""Near-duplicate documents and vectors, and repeated text, against brute force."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from logtally.llm.embeddings import near_duplicate_vectors
from logtally.llm.near_duplicates import near_duplicate_groups, parity_bits, super_minhash
from logtally.llm.repeated_text import LENGTH, remove_repeated_text

SCHEMA = "doc_id bigint, text string, lang string, component_id string, band string, digest string"


def components(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def made_up_texts():
    """Texts made up for the test: one original with many near copies, chains, repeats and odd ones."""
    draw = random.Random(4)
    vocabulary = ["w%d" % i for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE two", "one two", "é É é", "x " * 3000]
    for length in (40, 120, 300):
        base = [draw.choice(vocabulary) for _ in range(length)]
        for copy in range(25):
            words = list(base)
            for _ in range(copy % 7):
                words[draw.randrange(length)] = draw.choice(vocabulary)
            texts.append(" ".join(words))
        for _ in range(15):
            base = list(base)
            base[draw.randrange(length)] = "changed"
            texts.append(" ".join(base))
    texts += [" ".join(draw.choice(vocabulary) for _ in range(80)) for _ in range(40)]
    draw.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_document_groups_equal_brute_force(spark, words, percent):
    docs = made_up_texts()
    sets = {i: shingles(t, words) for i, t in docs}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(sets, links)
    df = spark.createDataFrame([(i, t, "en", "x", "y", "z") for i, t in docs], SCHEMA)
    found = {r["doc_id"]: r for r in near_duplicate_groups(df, words, percent).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == expected[i]) for i, r in found.items())


def test_parity_bits_never_overstate_a_difference():
    draw = np.random.default_rng(3)
    for size, changed in ((0, 5), (30, 4), (150, 60), (3000, 900)):
        common, a, b = (draw.integers(0, 1 << 63, n, np.uint64) for n in (size, changed, changed + 1))
        one, other = parity_bits(np.concatenate([common, a, common, b]),
                                 np.array([0, size + changed, 2 * size + 2 * changed + 1])).reshape(2, -1)
        found = int(np.bitwise_count((one ^ other).view(np.uint64)).sum())
        assert 0 < found <= 2 * changed + 1 and found % 2 == 1


def test_document_groups_of_odd_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    rows = [(1, "same words here"), (1, "same words here"), (None, "same words here"), (2, None)]
    found = sorted(map(tuple, near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
                       .collect()), key=repr)
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (None, 1, None, True)]


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 1 << 63, 1500).astype(np.uint64)
    sets = [values[:1000], values[200:1200], values[:3], values[:0]]
    signature = super_minhash(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets]), 1000)
    assert abs((signature[0] == signature[1]).mean() - 800 / 1200) < 0.05
    assert len(np.unique(signature[2] & np.uint64(0xFFFFFFFF))) >= 3 and (signature[3] == signature[3].max()).all()


def test_vector_groups_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, 24))
    rows = [centres[i % 20] + draw.normal(size=24) * (0.05 if i % 3 else 0.3) for i in range(300)]
    rows += [rows[0], rows[0], rows[1] * 5]
    rows = [np.float32(r) for r in rows]
    unit = np.array(rows, np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    expected = components(range(len(rows)), zip(*np.nonzero(close)))
    data = [(i, [float(x) for x in r], 1) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    data += [(1000 + i, v, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(data, "vec_id bigint, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(df).collect()}
    assert len(found) == len(data)
    for i, row in found.items():
        links, component = (close[i].sum(), expected[i]) if i < 1000 else (0, i)
        assert (row["n_links"], row["component_id"], row["kept"]) == (links, component, component == i)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def without_repeats(texts):
    bodies = [(t or "").encode() for t in texts]
    starts = {}
    for i, body in enumerate(bodies):
        for at in range(len(body) - LENGTH + 1):
            starts.setdefault(body[at:at + LENGTH], []).append((i, at))
    covered = [bytearray(len(b)) for b in bodies]
    for places in starts.values():
        if len(places) > 1:
            for i, at in places:
                covered[i][at:at + LENGTH] = b"\1" * LENGTH
    return [(len(b), sum(c), len(re.findall(b"\1+", bytes(c))), bytes(x for x, y in zip(b, c) if not y))
            for b, c in zip(bodies, covered)]


def made_up_passages():
    draw = random.Random(9)
    write = lambda n: "".join(draw.choice("abcdefgh éß") for _ in range(n))
    shared = [write(n) for n in (199, 200, 201, 350, 900)]
    texts = [write(draw.randrange(0, 900)) + draw.choice(shared) + write(draw.randrange(0, 300)) for _ in range(60)]
    whole = write(700)
    return texts + [whole, whole, whole + "x", None, "", "abc" * 400, "z" * 1000, write(199), shared[2], shared[2][1:]]


@pytest.mark.parametrize("crowded", [1000, 2])
def test_repeated_text_equals_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr("logtally.llm.repeated_text.CROWDED", crowded)
    texts = made_up_passages()
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, anchor string")
    found = {r["doc_id"]: r for r in remove_repeated_text(df).collect()}
    for i, (size, removed, spans, kept) in enumerate(without_repeats(texts)):
        row = found[i]
        assert (row["n_bytes"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == (size, removed, spans, kept), i
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_long_texts_are_cut_in_parts(spark, monkeypatch):
    monkeypatch.setattr("logtally.llm.repeated_text.PART", 1500)
    test_repeated_text_equals_brute_force(spark, monkeypatch, 1000)
