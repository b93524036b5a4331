"""Ready-made jobs over a folder of tables, one per operator: (spark, folder) -> DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from logtally.llm.decontamination import benchmark_leaks
from logtally.llm.embeddings import near_duplicate_vectors
from logtally.llm.filter_audit import audit_document_filters
from logtally.llm.language import LanguageModel, host_of, identify_languages
from logtally.llm.main_text import extract_main_text
from logtally.llm.mixing import mix_sources
from logtally.llm.near_duplicates import near_duplicate_groups
from logtally.llm.piece_encoding import encode_pieces
from logtally.llm.repeated_text import remove_repeated_text
from logtally.llm.secrets import secret_report
from logtally.llm.tables import stored
from logtally.llm.toxicity import toxicity_report
from logtally.llm.vector_codes import compress_vectors
from logtally.sources.tables import read_table


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase of one, with the item."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    return remove_repeated_text(read_table(spark, folder, "documents")).drop("kept")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=3, percent=85)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that the sources approach equal token shares, none more than four times."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "pass", "mix_order")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embedding vectors linked by a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), threshold=0.95)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, declared language and address."""
    model = LanguageModel.fit(read_table(spark, folder, "documents"))
    pages = read_table(spark, folder, "pages")
    host = host_of(F.col("url"))
    visible = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1)
    return identify_languages(pages.select(F.col("page_id").alias("id"), visible.alias("text"), declared.alias("declared"),
                                           F.substring_index(host, ".", -1).alias("suffix"), host.alias("host")), model) \
        .withColumnRenamed("id", "page_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and tokens in every document, with their places."""
    return secret_report(read_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-part code for every embedding vector, its error, and the error of its whole label."""
    codes, books = compress_vectors(read_table(spark, folder, "embeddings"))
    numbers = books.entries.reshape(-1).tolist() if books else []
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    codes = stored(codes, "vector_codes")
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The number and digest of every document's vocabulary pieces, and of the text decoded from them.

    ``model`` is the path of the vocabulary, by default the 32k one in the folder TOKENIZER_DIR.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoded = encode_pieces(read_table(spark, folder, "documents"), file.read())
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return audit_document_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
