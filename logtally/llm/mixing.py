"""Mix sources to target weights: temperature mixing realised as budgeted block permutations.

A source with share p of all tokens gets weight p^a / sum(p^a). The exponent a runs from 1
(the natural mix) to 0 (equal weights); bisection finds the largest a that reaches a wanted
entropy, and the least a that keeps every source within a number of repetitions.

A source's part of the token budget is a number of whole passes and a rest. The rest takes
documents in a pseudo-random order of blocks, and within a block, until its tokens are
spent: whole blocks by their totals, and the one block at the boundary row by row. So only
one block of a source is ever ordered, however many rows the source holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from logtally.llm.tables import stored

BLOCKS = 1024


def temperature_weights(tokens: dict[str, int], exponent: float) -> dict[str, float]:
    """Normalised weights tokens^exponent; sources without tokens get 0."""
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent if n else 0.0 for s, n in tokens.items()}
    norm = sum(raised.values())
    return {s: w / norm if norm else 0.0 for s, w in raised.items()}


def entropy(weights: dict[str, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def choose_exponent(tokens: dict[str, int], budget: float, target_entropy: float | None = None,
                    max_repeats: float | None = None, steps: int = 60) -> float:
    """Bisect the exponent: flat enough for ``target_entropy`` (as a share of the largest
    possible entropy), but never so flat that a source is repeated more than ``max_repeats``
    times. Where the two conflict the repetition limit wins; where no exponent keeps to the
    limit the natural mix (1) is used."""
    live = [s for s, n in tokens.items() if n]
    if len(live) < 2:
        return 1.0

    def bisect(holds_below) -> float:
        low, high = 0.0, 1.0
        for _ in range(steps):
            middle = (low + high) / 2
            low, high = (middle, high) if holds_below(middle) else (low, middle)
        return (low + high) / 2

    exponent = 1.0
    if target_entropy is not None:
        wanted = target_entropy * math.log(len(live))
        if entropy(temperature_weights(tokens, 1.0)) < wanted:
            exponent = bisect(lambda a: entropy(temperature_weights(tokens, a)) >= wanted)
    if max_repeats is not None:
        def too_often(a: float) -> bool:
            weights = temperature_weights(tokens, a)
            return any(weights[s] * budget > max_repeats * tokens[s] * (1 + 1e-9) for s in live)
        if too_often(exponent):
            exponent = bisect(too_often) if not too_often(1.0) else 1.0
    return exponent


def _draw(seed: int, *columns: Column) -> Column:
    """A pseudo-random bigint that depends only on its arguments."""
    return F.xxhash64(F.lit(seed), *columns)


def mix_sources(docs: DataFrame, budget_share: float = 1.0, target_entropy: float = 0.95,
                max_repeats: float = 4.0, seed: int = 17) -> DataFrame:
    """Draw documents until each source has its weight of the token budget.

    The budget is ``budget_share`` times the tokens (runs of non-space characters) of
    ``docs``. Returns the rows of ``docs`` as often as drawn, with ``pass`` (0 for the
    first) and ``mix_order`` (sort by it to read the mix); columns of those names are
    replaced. A null source is a source of its own. Texts without tokens cost nothing and
    come with every whole pass of their source, and at least once. Each source keeps within
    its budget, by less than one document. The number of sources must fit the driver.
    """
    docs = docs.drop("pass", "mix_order", "__tokens", "__source", "__block", "__place")
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    narrow = docs.select(source.alias("source"), F.col("doc_id"),
                         F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).alias("tokens"))
    placed = stored(narrow.select("source", "tokens", *_places(seed, F.col("source"))), "mixing")
    blocks = placed.groupBy("source", "block").agg(F.sum("tokens").cast("long").alias("tokens"))
    by_source: dict[str, dict[int, int]] = {}
    for row in blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect():
        by_source[row["source"]] = int(row["tokens"] or 0)
    budget = budget_share * sum(by_source.values())
    weights = temperature_weights(by_source, choose_exponent(by_source, budget, target_entropy, max_repeats)) \
        if budget else dict.fromkeys(by_source, 0.0)
    plan = [(s, int(weights[s] * budget // n) if n else 1, int(weights[s] * budget % n) if n else 0)
            for s, n in by_source.items()]
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan, "source string, passes int, rest long")

    running = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = (blocks.join(plan, "source").withColumn("upto", F.sum("tokens").over(running))
            .where("upto > rest").groupBy("source", "rest")
            .agg(F.min(F.struct("block", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"))).alias("edge"))
            .select("source", F.col("edge.block").alias("block"), F.col("edge.left").alias("left")))
    within = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (placed.join(F.broadcast(edge), ["source", "block"])
            .withColumn("upto", F.sum("tokens").over(within)).where(F.col("upto") <= F.col("left"))
            .groupBy("source").agg(F.max("place").alias("last_place")))
    limits = (plan.join(edge, "source", "left").join(last, "source", "left")
              .select(F.col("source").alias("__source"), "passes", F.col("block").alias("edge_block"), "last_place"))

    block, place = _places(seed, source)
    taken = (block < F.col("edge_block")) | ((block == F.col("edge_block")) & (place <= F.col("last_place")))
    times = F.col("passes") + F.coalesce(taken, F.lit(False)).cast("int")
    columns = [docs[c] for c in docs.columns]
    return (docs.join(F.broadcast(limits), source == F.col("__source"))
            .select(*columns, F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))).alias("pass"))
            .withColumn("mix_order", _draw(seed + 1, F.col("pass"), F.col("doc_id"))))


def _places(seed: int, source: Column) -> tuple[Column, Column]:
    """A document's block in its source's permutation, and its place in the block."""
    draw = _draw(seed, source, F.col("doc_id"))
    return F.pmod(draw, F.lit(BLOCKS)).alias("block"), F.shiftright(draw, 10).alias("place")
