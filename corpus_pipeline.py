"""From raw documents to packed training sequences.

Stages run in order over the ``documents`` table. Each one's result is written
as Parquet and read again, so a lost executor or a stopped run costs one stage
at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.llm import jobs, line_quality, mixing, near_duplicates, outliers, packing, tokens
from fraudframe.session import job_folder, materialize
from fraudframe.sources.tables import read_table


KEY = "_row_key"  # no column of documents has this name


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key: the id and a digest of the whole row.

    Ids can be null or name several texts. Only rows that are equal in every
    column share a key, and those deserve the same verdict.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*docs.columns)).cast("binary")))
    return docs.withColumn(KEY, F.struct("doc_id", digest.alias("digest")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is rejected."""
    return docs.join(rejected.select(KEY).distinct(), KEY, "left_anti").drop(KEY)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far outside their language and source."""
    keyed = _keyed(docs)
    judged = outliers.quality_rules(keyed.select(KEY, "lang", "source", "text"), ["lang", "source"])
    return _without(keyed, judged.filter("not kept"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines look bad to the line model fitted on this run's labelled documents."""
    keyed = _keyed(docs)
    model = line_quality.train_line_model(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return _without(keyed, line_quality.score_quality(keyed.select(KEY, "text"), model).filter(F.col("score") < jobs.GOOD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 in 100 five-word shingles, and of equal rows."""
    keyed = _keyed(docs)
    found = near_duplicates.near_duplicates(keyed, KEY, percent=80)
    return _without(keyed.dropDuplicates([KEY]), found.filter("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, and repeat those of scarce sources up to four times in all.

    One corpus of tokens is shared out by weight, and a source whose share is
    below its size still keeps all it has, so the result is less than twice the input.
    """
    keyed = _keyed(docs)
    tree = jobs.in_source_tree(keyed.withColumn("doc_id", F.col(KEY)))
    sized = materialize(tokens.token_counts(tree, tokens.tokenizer_file()))
    mixed = mixing.mix(sized, "doc_id", jobs.MIX_LEVELS, jobs.MIX_WEIGHTS, share=1.0, epochs=4, least=1)
    times = mixed.groupBy(F.col("doc_id").alias(KEY)).agg((F.max("epoch") + 1).cast("int").alias("_times"))
    copies = keyed.join(times, KEY).select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_copy"))
    return copies.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of up to 2048 token ids, 16 bits each, with the documents in them."""
    pieces = tokens.token_pieces(docs, tokens.tokenizer_file(), jobs.SEQUENCE_TOKENS, id_bytes=2)
    pieces = materialize(pieces.withColumn("row", F.monotonically_increasing_id()))
    # Places are found without the ids, which then move only to join them and to form sequences.
    placed = packing.pack(pieces.drop("ids"), jobs.SEQUENCE_TOKENS, ["row"])
    return packing.packed_sequences(placed.join(pieces.select("row", "ids"), "row"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``data_dir``; the result is the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = f"{job_folder(spark, 'corpus')}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
