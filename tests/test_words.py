"""Word normalisation, raw tokens and corpus word counts."""

from collections import Counter

import pytest

from logtally.operators import words as wd
from logtally.plans import corpus
from tests.helpers import java_split, words as brute_words


def word_counts(spark, lines, stops=("a", "an", "the")):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    return {r.word: r["count"] for r in wd.word_counts(df, stop_words=stops).collect()}


def test_empty_line_gives_no_words(spark):
    assert word_counts(spark, [""], stops=()) == {}


def test_two_sentences_with_a_stop_word(spark):
    got = word_counts(spark, ["To be or not to be.", "That is the question."], stops=("the",))
    assert got == {"be": 2, "is": 1, "not": 1, "or": 1, "question": 1, "that": 1, "to": 2}


@pytest.mark.parametrize("token,word", [
    ("Be.", "be"), ("be.,", "be"), ("be,.", "be,"), (",.be", "be"), (".,be", ",be"),
    ("be...", "be.."), ("...", "."), ("Hi!", "hi!"), ("ÉTÉ", "été"), ("\u039f\u0394\u039f\u03a3", "\u03bf\u03b4\u03bf\u03c2"),
    ("\u0130x", "i\u0307x"), ("The", None), (",,", None),
])
def test_piece_normalisation(spark, token, word):
    got = word_counts(spark, [f"x {token} y"], stops=("the", "x", "y"))
    assert got == ({} if word is None else {word: 1})


def test_no_break_space_does_not_split(spark):
    assert word_counts(spark, ["a\u00a0b c\td"], stops=()) == {"a\u00a0b": 1, "c": 1, "d": 1}


@pytest.mark.parametrize("line,on_ws,on_space", [
    ("", [""], [""]),
    (" ", [], []),
    (" a", ["", "a"], ["", "a"]),
    ("a  b ", ["a", "b"], ["a", "", "b"]),
    ("a\tb", ["a", "b"], ["a\tb"]),
])
def test_raw_tokens_follow_java_split(spark, line, on_ws, on_space):
    df = spark.createDataFrame([(line,)], "value string")
    ws = [r.token for r in wd.tokens(df, split_on="whitespace").collect()]
    sp = [r.token for r in wd.tokens(df, split_on="space").collect()]
    assert ws == on_ws == java_split(line, r"[ \t\n\x0b\f\r]+")
    assert sp == on_space == java_split(line, " ")


def test_corpus_word_count_matches_brute_force_and_round_trips(spark, data_root):
    for sf in ("sf0.001", "odd"):
        folder = str(data_root / sf)
        lines = [r.value for r in spark.read.parquet(f"{folder}/text_lines.parquet").collect()]
        expected = Counter(w for line in lines for w in brute_words(line))
        got = {r.word: r["count"] for r in corpus.corpus_word_count(spark, folder).collect()}
        assert got == dict(expected)
        totals = corpus.word_totals(spark, folder).first()
        assert tuple(totals) == (len(lines), sum(1 for l in lines if not brute_words(l)),
                                 len(expected), sum(expected.values()))
        top = corpus.top_words(spark, folder).collect()
        ranked = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        assert [(r["rank"], r.word, r["count"]) for r in top] == [(i + 1, w, c) for i, (w, c) in enumerate(ranked)]


def test_frequent_words_meet_their_error_bound(spark, data_root):
    folder = str(data_root / "sf0.01")
    exact = {r.word: r["count"] for r in wd.word_counts(spark.read.parquet(f"{folder}/text_lines.parquet")).collect()}
    n, phi = sum(exact.values()), 0.001
    got = {r.word: r.count_est for r in corpus.approx_top_words(spark, folder, phi).collect()}
    assert all(w in got for w, c in exact.items() if c > phi * n)
    assert all(exact[w] >= phi * n / 2 for w in got)
    assert all(abs(got[w] - exact[w]) <= phi * n / 2 for w in got)
