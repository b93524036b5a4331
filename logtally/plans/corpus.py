"""Jobs over a stored text corpus (table ``text_lines``)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtally.functions.text import DEFAULT_STOP_WORDS
from logtally.operators import reports, sketches, words as wd
from logtally.session import job_dir
from logtally.sinks.records import read_word_counts, write_word_counts
from logtally.sources.tables import TEXT_LINES, read_table


def run_word_count(spark: SparkSession, lines: DataFrame, output: str,
                   stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Count every normalised word of ``lines.value`` (stop words, by default a, an and the, left out),
    write one ``WordCount(<word>,<count>)`` record per word to ``output`` and return the
    counts read back from it."""
    write_word_counts(wd.word_counts(lines, stop_words=stop_words), output)
    return read_word_counts(spark, output)


def word_count_job(spark: SparkSession, input_path: str, output: str,
                   stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """Corpus word count over text files: one line of the corpus per line of text."""
    return run_word_count(spark, spark.read.option("lineSep", "\n").text(input_path), output, stop_words)


def corpus_word_count(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, TEXT_LINES).select("value")
    return run_word_count(spark, lines, job_dir(spark, "corpus_word_count") + "/word_counts")


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    counts = wd.word_counts(read_table(spark, folder, TEXT_LINES))
    return reports.top_ranked(counts, 20, [F.desc("count"), F.asc("word")]).select("rank", "word", "count")


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    return wd.corpus_totals(read_table(spark, folder, TEXT_LINES))


def approx_top_words(spark: SparkSession, folder: str, phi: float = 0.001) -> DataFrame:
    """Frequent words (share above φ) with estimated counts, from bounded summaries."""
    w = wd.words(read_table(spark, folder, TEXT_LINES))
    return (sketches.frequent_items(w, "word", phi)
            .select(F.col("item").alias("word"), F.col("count_est").cast("bigint").alias("count_est")))
