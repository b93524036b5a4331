"""Secrets in texts, found with a trigram index of the rules and verified by their patterns.

Each rule's pattern is turned into a Boolean query over the three-character strings that
every match must hold. An inverted index lists, for each of those trigrams, the documents
that hold it; a rule is run only on the documents that satisfy its query. A rule whose
matches have no mandatory trigram runs on every document. Everything is built-in column
functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Trigram query in disjunctive form: any of these sets, all of its trigrams.
Query = frozenset[frozenset[str]]


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` (leftmost, not overlapping) whose ``group``
    has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _strings(pattern: str) -> list[list[str]]:
    """The alternatives of a pattern, each as the literal runs that any match of it holds in order.

    Characters outside classes, groups of literal alternatives and ``?`` after one character
    are followed; anything else ends a run, which can only weaken the query.
    """
    items = re._parser.parse(pattern)

    def walk(nodes) -> list[list[str]]:
        found = [[""]]
        for op, value in nodes:
            name = str(op)
            if name == "LITERAL":
                found = [runs[:-1] + [runs[-1] + chr(value)] for runs in found]
                continue
            if name == "SUBPATTERN":
                options = walk(value[3])
            elif name == "BRANCH":
                options = [runs for branch in value[1] for runs in walk(branch)]
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and str(value[2][0][0]) == "LITERAL":
                options = [[""], [chr(value[2][0][1])]]
            elif name == "MAX_REPEAT" and value[0] > 0:
                options = [runs + [""] for runs in walk(value[2])]
            else:
                options = [["", ""]]
            found = [a[:-1] + [a[-1] + b[0]] + b[1:] for a in found for b in options]
        return found

    return walk(items)


def trigram_query(pattern: str) -> Query | None:
    """The trigrams (in lower case) any match of ``pattern`` must hold; None when there are none."""
    options = {frozenset(run[i:i + 3].lower() for run in runs for i in range(len(run) - 2))
               for runs in _strings(pattern)}
    return None if frozenset() in options else frozenset(options)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, doc_id) of ``docs`` over ``trigrams``, ignoring case."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "doc_id")


def candidate_rules(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For every document that some rule's trigram query selects: (doc_id, kinds)."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for option in q for t in option})
    held = trigram_postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query: Query) -> Column:
        tests = [F.size(F.array_except(F.array(*[F.lit(t) for t in sorted(option)]), "held")) == 0
                 for option in sorted(query, key=sorted)]
        return F.greatest(*tests, F.lit(False))

    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(k)) for k, q in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches in ``text`` as an array of (start, rank, finish, kind), in code points.

    The text between matches and the matches themselves alternate, so their lengths add up
    to the positions.
    """
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,rank:int,finish:int,kind:string>>)")
                     .alias("spans"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.coalesce(item["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("rank"), end.alias("finish"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(item["part"] >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(lengths, start, step, lambda state: state["spans"])


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``spans`` to ``docs``: every secret as (start, rank, finish, kind), by start, then rule order.

    Positions count code points, ``finish`` is exclusive. A null text has no spans; a null
    doc_id is scanned by every rule. Other columns are kept, whatever their names, but one
    called ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = candidate_rules(docs.where("doc_id is not null"), rules).select(
        F.col("doc_id").alias("__doc"), F.col("kinds").alias("__kinds"))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,finish:int,kind:string>>)")
    found = []
    for order, rule in enumerate(rules):
        due = text.rlike(rule.pattern)
        if trigram_query(rule.pattern):
            due = (F.col("doc_id").isNull() | F.array_contains("__kinds", rule.kind)) & due
        found.append(F.when(due, rule_spans(text, rule, order)).otherwise(none))
    return (docs.join(kinds, docs["doc_id"] == kinds["__doc"], "left")
            .withColumn("spans", F.array_sort(F.concat(*found))).drop("__doc", "__kinds"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["finish"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["finish"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark)))
                        .otherwise(state["out"]).alias("out"))

    return F.aggregate(spans, start, step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many base secrets of each kind, their digest, and all spans as text."""
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_spans(docs.select("doc_id", "text")).select(
        "doc_id", *[number(k) for k in kinds], F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
