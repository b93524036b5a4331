"""How filters of a corpus interact: what each removes first, again, alone and on average over all orders.

A set of filters already applied is a state of the subset lattice, and applying one more is an
edge. What an edge removes depends on the two alone, not on the order that led there. So the
orders are never run: rows are counted once by the filters they fail, each edge's figures
follow from those counts, and each order reads its steps from the edges it passes. For
the average over all orders, an edge's removals are weighted by the number of orders through
it: those that reach its begin times those that lead on from its end.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, functions as F

from logtally.llm.tables import stored

#: Letters of the document filters, in the order of ``document_failures``.
DOCUMENT_FILTERS = "ABCDE"
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def order_counts(filters: int) -> dict[tuple[int, int], int]:
    """For each edge (applied filters as bits, next filter): the number of orders that pass it."""
    states = range(1 << filters)
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    edges = [(state, f) for state in states for f in range(filters) if not state >> f & 1]
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state, f in edges}


def audit_filters(rows: DataFrame, filters: str) -> DataFrame:
    """Figures of every filter at every step of every order, for each part of ``rows``.

    ``rows`` has part, failed (bit i set where the row fails the i-th of ``filters``, one letter
    each), and good and toxic (booleans). Returns part, filter_order, step and, of the filter
    applied at that step: kept, removed, redundant (failing, but removed before), unique_fails
    (failing no other), good_lost and toxic_lost (among removed), and shapley (removed, added up
    over all orders). Every part has every order and step. The number of orders is the factorial
    of the number of filters, at most 7. An empty table gives an empty audit.
    """
    if len(filters) > 7:
        raise ValueError("at most 7 filters: every order is listed")
    spark = rows.sparkSession
    one = F.lit(1).cast("bigint")
    counts = rows.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"),
                                                F.count_if("toxic").alias("toxic"))
    edges = F.array(*[F.struct(F.lit(state).alias("before"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"),
                               (one * orders).alias("orders"))
                      for (state, f), orders in order_counts(len(filters)).items()])
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    earlier = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(column: str, condition) -> F.Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))
    steps = (counts.select("*", F.inline(edges)).groupBy("part", "before", "filter", "orders").agg(
        total("n", ~fails & ~earlier).alias("kept"), total("n", fails & ~earlier).alias("removed"),
        total("n", fails & earlier).alias("redundant"), total("n", F.col("failed") == F.col("bit")).alias("unique_fails"),
        total("good", fails & ~earlier).alias("good_lost"), total("toxic", fails & ~earlier).alias("toxic_lost")))
    average = steps.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    passed = [("".join(filters[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
              for order in permutations(range(len(filters))) for step in range(len(filters))]
    orders = spark.createDataFrame(passed, "filter_order string, step int, before int, filter int")
    return (steps.join(average, ["part", "filter"]).join(F.broadcast(orders), ["before", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))


def document_failures(docs: DataFrame) -> DataFrame:
    """The filters that each of ``docs`` (doc_id, text, source) fails, as bits of ``failed``.

    In order: under 200 words; fewer than half of the words distinct; over 2% capitals A-Z; any
    of ``#$%&*|``; the same text as a document with a smaller doc_id. A null text is empty. A
    document without a doc_id is never a repeat; of rows with the same doc_id and text either all
    are repeats or none. Returns doc_id, part (the source, empty where null) and failed.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split("text", WORD_BREAKS), lambda w: w != "")
    read = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    split = read.select("doc_id", "part", "text", F.size(words).alias("words"),
                        F.size(F.array_distinct(words)).alias("distinct"))
    conditions = [F.col("words") < 200, F.col("distinct") * 100 < F.col("words") * 50,
                  F.regexp_count("text", F.lit("[A-Z]")) * 100 > F.char_length("text") * 2,
                  F.col("text").rlike("[#$%&*|]")]
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))
    judged = stored(split.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed.alias("failed")),
                    "document_failures")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeat = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << len(conditions)).otherwise(0)
    return (judged.join(first, ["digest", "doc_id"], "left")
            .select("doc_id", "part", (F.col("failed") + repeat).alias("failed")))


def audit_document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filters`` of ``document_failures``, with the good and toxic documents of ``labels``.

    ``labels`` has doc_id, quality and toxic; a document is good or toxic where any of its
    labels is 1, and neither without labels.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = document_failures(docs).join(marks, "doc_id", "left").select(
        "part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    return audit_filters(rows, DOCUMENT_FILTERS)
