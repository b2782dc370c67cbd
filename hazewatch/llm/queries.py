"""Jobs over the tables `documents`, `labels` and `embeddings` of a data folder.

Each applies one operator with production parameters to its whole table and returns
compact digests (counts and hashes) of the operator's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.llm import (
    bpe,
    exact_duplicates,
    language,
    near_duplicates,
    neighbours,
    packing,
    passages,
    phrases,
    quality_model,
    quality_rules,
    repeats,
    secret_scan,
)

DUPLICATE_GROUPS_SQL = """
WITH texts AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, and hashes of its token ids and of their decoded text."""
    vocabulary = bpe.default_vocabulary()
    tokens = bpe.encode_documents(_table(spark, data_dir, "documents"), vocabulary)
    decoded = bpe.decode_documents(tokens, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words cut as repeats of an earlier passage, and a hash of the rest."""
    found = passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs cut as repeated strings, and a hash of the rest."""
    found = repeats.remove_repeated_strings(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in training sequences of at most 2048."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), bpe.default_vocabulary())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: distinct shingles, its near-duplicate group, and whether it stands for the group."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the counts that the quality rules use, and their verdict."""
    return quality_rules.quality_rules(_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate credential: the document, its name, length and hash (never the value), and the verdict."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "name", F.length("value").cast("long").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every vector whose id is divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Documents whose checksum of the id leaves 1 modulo 3 are held out, to measure accuracy.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    vocabulary = bpe.default_vocabulary()
    languages = language.learn_languages(docs.where(~held_out), vocabulary)
    found = language.predict_languages(docs, languages, vocabulary)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones.

    Documents whose checksum of the id is divisible by 5 are held out, to measure accuracy.
    """
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = quality_model.score_quality(docs, labels.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many documents have the same text, and which of them stays (the latest id)."""
    return exact_duplicates.exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
