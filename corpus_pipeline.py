"""Turns raw documents into packed training sequences, in stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch import session
from hazewatch.llm import bpe, near_duplicates, packing, passages, quality_rules, secret_scan

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(found: DataFrame) -> DataFrame:
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    rejected = quality_rules.quality_rules(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose word shingles overlap by 80 per cent or more."""
    surplus = near_duplicates.near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that repeat an earlier one; the rest of each text stays as it is."""
    found = passages.remove_repeated_passages(docs, carry=("lang", "source"), keep_layout=True)
    return _with_text(found.withColumnRenamed("kept_text", "text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials by a mark."""
    return _with_text(secret_scan.mask_secrets(docs, secret_scan.scan_secrets(docs), carry=("lang", "source")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of what is left into training sequences."""
    return packing.pack_documents(docs, bpe.default_vocabulary())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to `documents`; each result is written and read again by the next."""
    folder = session.work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
