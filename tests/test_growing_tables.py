"""Streams over tables stored as folders, and exports with an incomplete header."""

from __future__ import annotations

import os

from conftest import data_dir
from fraudframe.plans import exports as batch
from fraudframe.streaming import jobs


def test_stream_follows_a_folder_of_part_files(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "raw_lines.parquet"))
    path = str(tmp_path / "raw_lines.parquet")
    lines.filter("line_id % 3 <> 0").repartition(3).write.parquet(path)
    jobs.stream_ingest_exports(spark, str(tmp_path))
    lines.filter("line_id % 3 = 0").coalesce(1).write.mode("append").parquet(path)
    streamed = jobs.stream_ingest_exports(spark, str(tmp_path))
    whole = batch.ingest_raw_exports(spark, data_dir("sf0.001")).select(streamed.columns)
    assert streamed.count() == whole.count() and streamed.exceptAll(whole).count() == 0
