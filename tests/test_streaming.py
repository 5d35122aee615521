"""Streaming forms equal the batch definitions, across micro-batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_pandas
from tidewater.plans import fraud, orders
from tidewater.sources.tables import read_table
from tidewater.streaming import jobs
from tidewater.streaming.runner import StagedJob, read_json_records, read_snapshot, run_until_idle


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """sf0.01 payments and orders re-written as four files, one per quarter of
    event time, written one after another so the file source reads them in
    event-time order."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = tmp_path_factory.mktemp("split")
    for name, ts in (("payment_transactions", "transaction_time"), ("order_events", "order_timestamp")):
        df = read_table(spark, src, name).withColumn("_us", F.unix_micros(ts))
        cuts = df.approxQuantile("_us", [0.25, 0.5, 0.75], 0.0)
        bounds = [None, *cuts, None]
        for lo, hi in zip(bounds, bounds[1:]):
            part = df
            if lo is not None:
                part = part.where(F.col("_us") > lo)
            if hi is not None:
                part = part.where(F.col("_us") <= hi)
            part.drop("_us").coalesce(1).write.mode("append").parquet(str(out / f"{name}.parquet"))
    for name in ("customer_accounts", "product_catalog"):
        read_table(spark, src, name).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def test_fraud_alerts_stream_equals_batch_over_batches_and_restart(spark, split_tables, tmp_path):
    accounts = read_table(spark, split_tables, "customer_accounts")
    job = jobs.start_fraud_alerts(spark, None, accounts, str(tmp_path / "fraud"))
    stream = jobs.replay(spark, split_tables, "payment_transactions", max_files_per_trigger=1) \
        .withWatermark("transaction_time", "5 seconds")
    run_until_idle(job.start(stream, "fraud_split"))
    run_until_idle(job.start(stream, "fraud_split"))        # restart: nothing new, nothing repeated
    job.flush()
    got = read_json_records(spark, job.output, jobs.ALERT_SCHEMA)
    want = spark_pandas(fraud.run_fraud_alerts(spark, split_tables).drop("detected_at"))
    assert got.select("transaction_id").distinct().count() == got.count()
    assert_same(got, want)


def test_order_etl_upserts_are_idempotent(spark, split_tables, tmp_path):
    folder = str(tmp_path / "etl")
    c, p = read_table(spark, split_tables, "customer_accounts"), read_table(spark, split_tables, "product_catalog")
    body = jobs.order_etl_batch(spark, c, p, folder)
    src = read_table(spark, split_tables, "order_events")
    halves = src.randomSplit([0.5, 0.5], seed=1)
    body(halves[0], 0)
    body(halves[1], 1)
    body(halves[1], 1)                                      # a replayed micro-batch
    got = read_snapshot(spark, f"{folder}/warehouse")
    assert_same(got, spark_pandas(orders.run_warehouse_orders(spark, split_tables)))


from tidewater.plans import  services


def test_rows_dropped_by_watermark_are_counted(spark, tmp_path):
    import datetime as dt
    from tidewater.sources.tables import SCHEMAS
    folder = tmp_path / "src"
    base = dt.datetime(2025, 11, 1, 12, 0, tzinfo=dt.timezone.utc)
    cols = SCHEMAS["app_metrics"]
    first = [("m1", "svc", "/a", 10, 200, None, base + dt.timedelta(hours=2))]
    late = [("m2", "svc", "/a", 20, 200, None, base)]                 # two hours behind the watermark
    spark.createDataFrame(first, cols).coalesce(1).write.parquet(str(folder / "app_metrics.parquet"))
    src = jobs.replay(spark, str(folder), "app_metrics", max_files_per_trigger=1).withWatermark("timestamp", "5 seconds")
    agg = services.current_metrics(src)
    q = agg.writeStream.format("noop").outputMode("append").option("checkpointLocation", str(tmp_path / "ck")) \
        .trigger(availableNow=True).start()
    run_until_idle(q)
    spark.createDataFrame(late, cols).coalesce(1).write.mode("append").parquet(str(folder / "app_metrics.parquet"))
    q = agg.writeStream.format("noop").outputMode("append").option("checkpointLocation", str(tmp_path / "ck")) \
        .trigger(availableNow=True).start()
    run_until_idle(q)
    assert jobs.rows_dropped_by_watermark(q) == 1
