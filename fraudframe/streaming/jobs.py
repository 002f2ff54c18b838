"""Structured Streaming versions of ingestion, scoring and evaluation.

Sources are file streams over one table's files. Each job keeps its checkpoint under the shared checkpoint
folder in a location keyed by its input, so stopping and rerunning resumes
from the last committed micro-batch. Outputs go to Parquet file sinks, whose
commit log makes them exactly-once: readers see each committed batch once,
however often a batch was retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.functions.columns import FEATURES
from fraudframe.operators import linear, metrics
from fraudframe.operators.examples import dedupe
from fraudframe.plans.sql_fragments import FEATURE_LIST, MODELS_CTE, margin_sql, not_nan_sql
from fraudframe.session import fingerprint, job_folder, materialize
from fraudframe.sources import exports, tables


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of one table's Parquet files; the table is a single file or a folder that can grow.

    Streams watch folders, so a single file is the one matching its name in the folder around it.
    """
    table, path = tables.read_table(spark, data_dir, name), tables.table_path(data_dir, name)
    reader = spark.readStream.schema(table.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, _, file_name = path.rpartition("/")
    if [f.rpartition("/")[2] for f in table.inputFiles()] == [file_name]:
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _state(spark: SparkSession, job: str, data_dir: str) -> str:
    return job_folder(spark, job, fingerprint(data_dir))


def _run_to_end(df: DataFrame, path: str, checkpoint: str) -> None:
    """Process everything available now into a Parquet sink, then stop."""
    q = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines as they arrive into typed rows and a quarantine.

    Two exactly-once sinks (typed rows, rejected lines) read the same source,
    each with its own checkpoint; a rerun resumes where each stopped.
    """
    state = _state(spark, "stream_ingest_exports", data_dir)
    typed, quarantine = exports.ingest_exports(table_stream(spark, data_dir, tables.EXPORT_LINES))
    _run_to_end(typed, f"{state}/typed", f"{state}/checkpoints/typed")
    _run_to_end(quarantine, f"{state}/quarantine", f"{state}/checkpoints/quarantine")
    return spark.read.parquet(f"{state}/typed").select(*exports.TYPED_COLUMNS)


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving transactions with every stored logistic model, once per transaction.

    Repeats are removed by streaming deduplication on ``txn_id`` with no
    watermark, so a copy arriving however late is still recognised (the
    state holds one key per transaction; use the RocksDB state store at
    scale). Models are static and few: their margins are literal
    expressions, so scoring needs no join.
    """
    state = _state(spark, "stream_score_transactions", data_dir)
    models = linear.load_models(tables.stored_models(spark, data_dir), ["logistic"])
    txns = table_stream(spark, data_dir, tables.TRANSACTIONS).select("txn_id", *FEATURES)
    ok = None
    for f in FEATURES:
        c = F.col(f).isNotNull() & ~F.isnan(F.col(f))
        ok = c if ok is None else ok & c
    unique = txns.where(ok).dropDuplicates(["txn_id"])
    scored = linear.score(unique, models).select(
        "model_id", "txn_id", "margin", (F.col("margin") >= 0).cast("double").alias("prediction")
    )
    _run_to_end(scored, f"{state}/scored", f"{state}/checkpoints/scored")
    return spark.read.parquet(f"{state}/scored").select("model_id", "txn_id", "margin", "prediction")


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each scorer's confusion counts current as score rows arrive.

    The label side (one row per labelled transaction) is written once as a
    table, so micro-batches join against it instead of recomputing it.
    Counts are a streaming aggregation; every micro-batch writes the
    complete, small counts table as a new snapshot, and readers take the
    latest one.
    """
    state = _state(spark, "stream_confusion_counts", data_dir)
    labels = materialize(
        dedupe(tables.transactions(spark, data_dir).select("txn_id", "class").where(F.col("class").isNotNull()))
    ).withColumnRenamed("class", "label")
    scores = (
        table_stream(spark, data_dir, tables.SCORES)
        .select("txn_id", "scorer", "score", F.col("decision").alias("prediction"))
        .where(F.col("score").isNotNull())
    )
    counts = metrics.confusion_counts(scores.join(labels, "txn_id", "inner"), ["scorer"])
    snapshots = f"{state}/snapshots"

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(snapshots)

    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state}/checkpoints/counts")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    snap = spark.read.parquet(snapshots)
    latest = snap.agg(F.max("epoch").alias("epoch"))
    return snap.join(latest, "epoch").select(
        "scorer",
        F.col("tp").cast("bigint"),
        F.col("fp").cast("bigint"),
        F.col("tn").cast("bigint"),
        F.col("fn").cast("bigint"),
    ).dropDuplicates(["scorer"])


# DuckDB SQL stating the expected result: the stream ends equal to this batch query.

_VALID_FEATURES = " AND ".join(f"{f} IS NOT NULL AND {not_nan_sql(f)}" for f in FEATURES)
STREAM_SCORE_TRANSACTIONS_SQL = f"""
WITH u AS (SELECT DISTINCT ON (txn_id) txn_id, {FEATURE_LIST} FROM card_txn WHERE {_VALID_FEATURES}),
{MODELS_CTE}
SELECT m.model_id, u.txn_id, {margin_sql()} AS margin,
       CASE WHEN {margin_sql()} >= 0 THEN 1e0 ELSE 0e0 END AS prediction
FROM u, models m WHERE m.kind = 'logistic'
"""
