"""The corpus operators as jobs over the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import class_lm, decontaminate, hard_negatives, language, licences, merkle, mixing, near_dups, personal, quality, secrets, sharding, warc
from .corpus import read_table


def fold(parts: int) -> Column:
    """A document's fold, from its doc_id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % parts


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a class language model trained on those outside fold 1 of 5."""
    docs = read_table(spark, tables_dir, "documents")
    model = class_lm.fit_class_model(docs.filter(fold(5) != 1))
    return class_lm.score_texts(docs, model).select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences of each document: of its entire text, and of single lines."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"), licences.known_licences(spark))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a test item, with the item and how much of it was found."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in each document: counts and a digest of known shapes, and all spans."""
    known = F.filter("spans", lambda x: x["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secrets.find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(secrets.joined(known), 256).alias("base_sha256"),
        secrets.joined(F.col("spans")).alias("spans"),
        count("entropy"),
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.judge_quality(docs, quality.fit_quality(docs, read_table(spark, tables_dir, "labels")))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as seekable WARC files and return what reading them back gives."""
    return warc.read_records(warc.archive_pages(read_table(spark, tables_dir, "pages"))).drop("payload")


def detect_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from those outside fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.detect_languages(docs, language.learn_languages(docs.filter(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which to train on documents so that small sources weigh more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents moved into 24 shards whose row counts differ by one at most: where each went, with the size and checksum of the text that arrived."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_to_shards(read_table(spark, tables_dir, "documents"), 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents over shingles of four words, and which document each keeps."""
    return near_dups.near_duplicates(read_table(spark, tables_dir, "documents"), width=4)


def sign_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and whether each still fits it after half of them lose their line ends."""
    docs = read_table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    after = merkle.row_digest(*fields[:-1], F.replace("text", F.lit("\n"), F.lit("")))
    leaves = docs.select("doc_id", "source", merkle.row_digest(*fields).alias("leaf"), F.when(changed, after).alias("after"))
    proved = merkle.merkle_manifest(leaves).withColumn("folded_root", merkle.fold(F.coalesce("after", "leaf"), F.col("proof")))
    beside = F.sha2(merkle.beside_path(F.col("proof")), 256)
    return proved.select("doc_id", "leaf", "subroot", "root", beside.alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def mine_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one in 50 vectors, after one in 7 changed its label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 50 == 0)


def find_personal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in each document: counts and a digest of plain ones, and all spans."""
    plain = F.filter("spans", lambda x: ~x["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal.find_personal(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, personal.KINDS), F.sha2(personal.joined(plain), 256).alias("base_sha256"), personal.joined(F.col("spans")).alias("spans")
    )
