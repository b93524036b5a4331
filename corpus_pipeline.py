"""Prepare a training corpus from raw documents in five stages.

Each stage takes the documents that the one before it kept and returns them with the
columns of the ``documents`` table; the last one returns the mix. ``run`` writes every
stage's result to the shared job folder and hands on the written table, so a failure costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtally.llm.decontamination import benchmark_leaks
from logtally.llm.language import UNKNOWN, LanguageModel, identify_languages
from logtally.llm.mixing import mix_sources
from logtally.llm.near_duplicates import near_duplicate_groups
from logtally.llm.secrets import redact, secret_spans
from logtally.llm.tables import stored
from logtally.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no recognisable language; correct the language of the rest.

    Documents without a doc_id are kept as they are.
    """
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                       F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    found = identify_languages(rows, LanguageModel.fit(docs)).where(F.col("language") != UNKNOWN) \
        .groupBy("id").agg(F.min("language").alias("found"))
    return docs.join(found, docs["doc_id"] == found["id"], "left").where("found is not null or doc_id is null") \
        .withColumn("lang", F.coalesce("found", "lang")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    extra = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or a paraphrase of one."""
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, access keys and tokens by a mark; keep every document."""
    clean = F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return secret_spans(docs).withColumn("text", clean).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that no source dominates; small sources repeat up to four times."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_by_temperature),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
