"""Vector codes, vocabulary pieces and the filter audit against brute force."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logtally.llm.filter_audit import audit_document_filters, audit_filters, order_counts
from logtally.llm.piece_encoding import PieceEncoder, encode_pieces
from logtally.llm.vector_codes import Codebooks, compress_vectors

VECTORS = "vec_id bigint, embedding array<double>, label int, code string, components string"


def nearest(part, book):
    distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
    return distances.index(min(distances)), min(distances)


def plain_codes(vectors, parts, entries, rounds):
    """Codes of {vec_id: components} by comparing every part with every entry."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[p], book)[0]].append(v[p])
            books[p] = [tuple(sum(c) // len(members[e]) for c in zip(*members[e])) if e in members else old
                        for e, old in enumerate(book)]
    return {i: ([nearest(v[p], books[p])[0] for p in range(parts)],
                sum(nearest(v[p], books[p])[1] for p in range(parts))) for i, v in cut.items()}, books


def test_vector_codes_equal_a_search_of_all_entries(spark):
    draw = random.Random(5)
    vectors = {i: [draw.choice([draw.gauss(0, 0.2), 0.25, -0.25]) for _ in range(12)] for i in range(0, 900, 3)}
    vectors[901] = vectors[0]
    rows = [(i, v, i % 3 or None, "x", "y") for i, v in vectors.items()]
    odd = [(1, None, 1), (2, [], 1), (4, [float("nan")] * 12, 1), (5, [None] + [0.0] * 11, 1),
           (7, [float("-inf")] + [0.0] * 11, None), (8, [0.5] * 7, 1), (10, [0.5] * 8, 1)]
    codes, books = compress_vectors(spark.createDataFrame(rows + [(*r, "x", "y") for r in odd], VECTORS).repartition(5),
                                    parts=4, entries=16, rounds=2)
    expected, entries = plain_codes({i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}, 4, 16, 2)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == expected
    assert books.entries.tolist() == [[list(e) for e in book] for book in entries]


def test_ties_between_entries_go_to_the_lower_number():
    books = Codebooks(np.array([[[5, 5], [0, 2], [2, 0], [0, 2], [1, 1]]]))
    assert books.nearest(np.array([[0, 0], [1, 2], [0, 2], [9, 9]]))[0].tolist() == [[4], [1], [1], [0]]


def test_odd_vector_tables_have_defined_codes(spark):
    empty, books = compress_vectors(spark.createDataFrame([], VECTORS))
    assert empty.isEmpty() and books is None
    same = [(None, [1e300, -1e300] * 8, None, "x", "y"), (3, [0.1] * 16, 1, "x", "y"), (3, [0.1] * 16, 1, "x", "y")]
    codes, _ = compress_vectors(spark.createDataFrame(same, VECTORS))
    found = codes.collect()
    assert [r["error"] for r in found] == [0, 0, 0]
    assert len({tuple(r["code"]) for r in found if r["vec_id"] == 3}) == 1


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def odd_texts():
    """Texts made up for the test."""
    draw = random.Random(9)
    letters = "aaabcdeehint  \t\n.,'é▁日本 ́😀\x00<>0x"
    return (["", " ", "   ", "▁", " ▁▁ a▁b", "<s></s><unk><0x0A>", "a" * 5000, "the " * 3000, "\r\n\t", "Ünïcödé 漢字 🙂🙂"]
            + ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(400)])


def test_pieces_equal_those_of_the_library(vocabulary):
    library, pieces = SentencePieceProcessor(model_proto=vocabulary), PieceEncoder(vocabulary)
    for text in odd_texts():
        assert pieces.encode(text) == library.encode(text)
    pieces.simple, pieces.split = False, lambda text: [text] if text else []
    for text in odd_texts():
        assert pieces.encode(text) == library.encode(text)


def test_encoded_texts_decode_to_themselves(spark, vocabulary):
    texts = odd_texts()
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, None, "x", "y"), (1, texts[1], "x", "y")]
    schema = "doc_id bigint, text string, ids string, decoded string"
    found = encode_pieces(spark.createDataFrame(rows, schema), vocabulary).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r["doc_id"]] if r["doc_id"] is not None else ""
        assert r["decoded"] == text.replace("▁", " ") and bool(r["ids"]) == bool(text)
    assert encode_pieces(spark.createDataFrame([], schema), vocabulary).isEmpty()


def plain_failures(docs):
    first = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield doc_id, source or "", {name for name, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search("[#$%&*|]", text)),
            doc_id is not None and first[text] < doc_id)) if fails}


def plain_audit(docs, labels):
    """Every order applied to every document."""
    good, toxic = ({d for d, *marks in labels if d is not None and marks[i] == 1} for i in (0, 1))
    parts = defaultdict(list)
    for doc_id, part, fails in plain_failures(docs):
        parts[part].append((doc_id, fails))
    rows, removed_in_all = {}, Counter()
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            kept = members
            for step, name in enumerate(order, 1):
                removed = [d for d in kept if name in d[1]]
                kept = [d for d in kept if name not in d[1]]
                removed_in_all[part, name] += len(removed)
                failing = sum(name in fails for _, fails in members)
                rows[part, order, step] = [
                    len(kept), len(removed), failing - len(removed), sum(fails == {name} for _, fails in members),
                    sum(d in good for d, _ in removed), sum(d in toxic for d, _ in removed)]
    return {key: (*row, removed_in_all[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_filter_audit_equals_running_every_order(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(600)]
    docs = []
    for doc_id in range(150):
        text = " ".join(draw.choice(words[:draw.choice([60, 600])]) for _ in range(draw.choice([150, 199, 200, 260])))
        text += draw.choice(["", "", " # ", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2])
        docs.append((doc_id, draw.choice([text, docs[-1][1] if docs else text]), draw.choice(["a", "b", "", None])))
    docs += [(200, None, "a"), (201, "", "c"), (202, "é x\x0bY" * 5000, "a"), (None, "", "a"), (3, docs[3][1], "b"),
             (201, "", "c")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 210, 2)] + [(4, 1, 0), (4, 0, 1), (None, 1, 1)]
    found = audit_document_filters(
        spark.createDataFrame([(*d, True, 1) for d in docs], "doc_id bigint, text string, source string, good boolean, part int")
        .repartition(3), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_audit(docs, labels)
    assert len(found) == 120 * 5 * 4


def test_orders_through_each_edge_add_up():
    for n in (1, 3, 5):
        counts = order_counts(n)
        for f in range(n):
            assert sum(orders for (_, g), orders in counts.items() if g == f) == math.factorial(n)


def test_audit_of_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert audit_document_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).isEmpty()
    rows = docs.select(F.lit("p").alias("part"), F.lit(0).alias("failed"), F.lit(True).alias("good"), F.lit(True).alias("toxic"))
    with pytest.raises(ValueError):
        audit_filters(rows, "ABCDEFGH")
