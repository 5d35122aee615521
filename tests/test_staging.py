"""Staging: a larger micro-batch is written by more tasks, not by larger ones."""

from pyspark.sql import functions as F

from tidewater.streaming.runner import StagedJob


def test_large_batches_are_staged_in_more_slices(spark, tmp_path):
    job = StagedJob(spark, str(tmp_path), "at", "0 seconds", finalize=lambda *a: None)
    job.slice_rows = 100
    batch = spark.range(5000).select("id", F.timestamp_seconds(F.col("id") + 1_762_000_000).alias("at"))
    job.stage(batch, 0)
    staged = spark.read.parquet(job.staging)
    assert staged.count() == staged.select("id").distinct().count() == 5000
    assert staged.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 400
