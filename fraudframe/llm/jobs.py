"""Corpus jobs: each applies one operator to a whole stored table.

Every job is a function ``(spark, data_dir) -> DataFrame`` over ``documents``,
``labels``, ``pages``, ``embeddings`` or ``conversations`` in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.llm import (
    archives,
    centroids,
    exact_duplicates,
    inner_products,
    line_quality,
    manifest,
    mixing,
    near_duplicates,
    outliers,
    packing,
    perspectives,
    piece_counts,
    sharding,
    tokens,
)
from fraudframe.llm.numbering import numbered
from fraudframe.session import job_folder, materialize
from fraudframe.sources.tables import read_table

SHARDS = 8
SEQUENCE_TOKENS = 2048
GOOD = 0.7  # least score of a document worth training on
LONG_FORM_CHARS = 8000
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"long": 0.5, "short": 0.5}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated web archives and list what the archives hold."""
    pages = archives.resolve_revisits(read_table(spark, data_dir, "pages"), "page_id", "html")
    folder = job_folder(spark, "archives")
    archive_id = archives.write_archives(pages, "page_id", "url", "html", folder)
    found = archives.read_archives(spark, folder, archive_id)
    return found.select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal documents to eight equal shards by id, and show where a ninth would take them."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)
    placed = sharding.assign_shards(placed, "doc_id", [1.0] * (SHARDS + 1), "grown_shard")
    rows = placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "grown_shard",
    )
    slots = numbered(rows, "shard", ["doc_id", "text_crc32", "size"], "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 in 100 of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def in_source_tree(docs: DataFrame) -> DataFrame:
    """Documents with a ``domain``. The corpus names none; long-form and
    short-form writing stand for them."""
    domain = F.when(F.length("text") >= LONG_FORM_CHARS, "long").otherwise("short")
    return docs.select("doc_id", domain.alias("domain"), "lang", "source", "text")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose documents, over up to four epochs, so that domains, languages and sources reach their weights."""
    docs = materialize(tokens.token_counts(in_source_tree(read_table(spark, data_dir, "documents")), tokens.tokenizer_file()))
    mixed = mixing.mix(docs, "doc_id", MIX_LEVELS, MIX_WEIGHTS, share=1.0, epochs=4)
    return mixed.select("doc_id", *MIX_LEVELS, "tokens", "epoch")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a line model fitted without the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = line_quality.train_line_model(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = line_quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def rotate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant, with that one as the assistant."""
    return perspectives.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def count_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens under a unigram vocabulary."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_counts.count_pieces(docs, piece_counts.piece_scores(tokens.tokenizer_file("piece_bpe_32k.model")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five largest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    found = inner_products.top_inner_products(vectors, F.col("id") % 50 == 0, 5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' tokens into as few training sequences as possible."""
    pieces = tokens.token_pieces(read_table(spark, data_dir, "documents"), tokens.tokenizer_file(), SEQUENCE_TOKENS)
    pieces = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    placed = packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "start", "ids_crc32"])
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by base rules and by how far its statistics lie from its group's."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return outliers.quality_rules(docs, ["lang", "source"]).select(
        "doc_id", *outliers.COUNTS, "base_failed", "kept", "distance"
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all vectors of 64 components around eight centroids, in ten rounds."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    return centroids.cluster_vectors(vectors, k=8, rounds=10, width=64, seed=3).withColumnRenamed("id", "vec_id")


def check_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash all documents into one root, and show which copies fail once half of them have lost their line breaks."""
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(tampered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = manifest.merkle_manifest(
        docs, "source", "doc_id", manifest.record_hash([*fields, F.col("text")]), manifest.record_hash([*fields, copy])
    )
    return found.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("path")).alias("proof_sha256"), "folded_root", "verified"
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents of identical text, of which the latest id stays."""
    found = exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
