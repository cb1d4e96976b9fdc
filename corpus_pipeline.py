"""From raw documents to token ids, in five stages.

Each stage reads the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkgrid.llm import bpe, decontaminate, jaccard_join, quality_rules, repeats
from parkgrid.llm.queries import vocabulary
from parkgrid.llm.tables import new_folder


def _packed(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one, so that no name clashes with what an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("other_columns"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return packed.select([F.col(c) if c in ("doc_id", "text") else F.col("other_columns")[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Null and empty texts have too few words and go.  Repeated rows are judged
    alike, and all columns stay as they are.
    """
    judged = quality_rules.judge_quality(_packed(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _unpacked(judged.where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Texts without a word are like no other and stay.  Of a repeated row one
    stays, and all columns stay as they are.
    """
    groups = jaccard_join.near_duplicates(docs)
    others = groups.where("not is_first").select(F.col("doc_id").alias("near_id"), F.col("content").alias("near_content"))
    same_row = F.col("doc_id").eqNullSafe(F.col("near_id")) & (F.unhex(F.md5(F.coalesce("text", F.lit("")))) == F.col("near_content"))
    return _unpacked(_packed(docs).join(others, same_row, "left_anti"), docs).dropDuplicates()


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has.

    A null text becomes empty.  ``n_chars`` follows the text; all other columns
    and rows stay as they are.
    """
    cleaned = repeats.remove_repeats(_packed(docs), whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    shorter = _unpacked(cleaned, docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question.

    Null texts contain none.  All columns and other rows stay as they are.
    """
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as packed little-endian 32-bit integers.

    A null text has none.  Every row gives one row.
    """
    encoded = bpe.encode(docs, vocabulary(spark))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
