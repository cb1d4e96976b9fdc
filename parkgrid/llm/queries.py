"""Runnable corpus queries: each reads the tables it needs from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkgrid.llm import (
    bpe,
    collocations,
    decontaminate,
    html_extract,
    jaccard_join,
    lexical_search,
    licenses,
    mixing,
    quality_rules,
    repeats,
    sharding,
    url_filter,
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """The ranks of the byte-level vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    return bpe.read_ranks(spark, f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    ranks = vocabulary(spark)
    encoded = bpe.encode(_table(spark, tables, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are worth keeping, by fixed limits and by learned rules."""
    judged = quality_rules.judge_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near-duplicates and its number of links."""
    return jaccard_join.near_duplicates(_table(spark, tables, "documents")).drop("content")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without its repeated passages."""
    return repeats.remove_repeats(_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark questions found in documents."""
    return decontaminate.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.scan_licenses(_table(spark, tables, "documents"))


def training_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt into 40 shards of the same mixture of sources."""
    dealt = sharding.assign_shards(_table(spark, tables, "documents"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to fetch or keep, by URL, given what the fetched ones hold."""
    return url_filter.judge_urls(_table(spark, tables, "pages"), bad=url_filter.mostly_symbols("html"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all web pages."""
    texts = html_extract.extract_text(_table(spark, tables, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes."""
    mixed = mixing.mix_sources(_table(spark, tables, "documents"))
    return mixed.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("taken")).drop("row")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language that occur together far more often than by chance."""
    return collocations.find_collocations(_table(spark, tables, "documents"))


def question_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that rank highest for each benchmark question."""
    return lexical_search.search(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
