"""Streaming jobs: each reads its inputs as streams and writes to restartable sinks.

A job is built from its inputs and a folder for its state, then started, once for what there is or on a
trigger for good::

    job = order_etl(spark, Inputs(spark, "/tables"), "/state/order_etl")
    job.start({"processingTime": "10 seconds"})

Built and started again with the same folder, it goes on where it stopped. ``run_*`` functions replay a folder
of tables through a job and return its final output. Jobs whose output waits for the watermark then
get a last row from the far future, so that the remaining windows close.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.time import epoch_us, micros, window_start_us
from tidewater.operators.ranking import keep_last
from tidewater.operators.sessions import null_safe_join
from tidewater.plans import (apps, chat, clickstream, customers, fraud, inventory, iot, orders, payment_features, profiles, sales,
                             services, tickets)
from tidewater.session import shared_folder
from tidewater.sources.avro import read_registry, renew_records
from tidewater.sources.connectors import decode_json, read_topic
from tidewater.sources.tables import EVENT_TIME, SCHEMAS, path_status, read_table
from tidewater.streaming.deadlines import late_orders, silent_devices
from tidewater.streaming.runner import (JSON_OPTIONS, KeyedUpsertJob, StagedJob, band, json_records,
                                        read_json_records, read_snapshot, replay, run_until_idle, snapshot_changes, upsert_snapshot)

SENTINEL_TIME = "2100-01-01 00:00:00+00:00"


class Inputs:
    """Where a job reads: streams and reference tables by name, here from a folder of tables."""

    def __init__(self, spark: SparkSession, tables: str):
        self.spark, self.tables = spark, tables

    def stream(self, name: str) -> DataFrame:
        return replay(self.spark, self.tables, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables, name)


class TopicInputs(Inputs):
    """Streams from message topics of the tables' names, with rows as JSON values; reference tables from the folder."""

    def __init__(self, spark: SparkSession, tables: str, servers: str):
        super().__init__(spark, tables)
        self.servers = servers

    def stream(self, name: str) -> DataFrame:
        return decode_json(read_topic(self.spark, self.servers, name), SCHEMAS[name]).select(*SCHEMAS[name].fieldNames())


class EndingInputs(Inputs):
    """Bounded tables as streams. ``end`` adds a row from the far future to each, which closes all windows."""

    def __init__(self, spark: SparkSession, tables: str, folder: str):
        super().__init__(spark, tables)
        self.ends: dict[str, str] = {}
        self.folder = folder

    def stream(self, name: str) -> DataFrame:
        self.ends[name] = f"{self.folder}/end/{name}"
        if path_status(self.spark, self.ends[name]) is None:
            self.spark.createDataFrame([], SCHEMAS[name]).write.parquet(self.ends[name])
        return super().stream(name).unionByName(self.spark.readStream.schema(SCHEMAS[name]).parquet(self.ends[name]))

    def end(self) -> None:
        for name, folder in self.ends.items():
            self.spark.range(1).select(*[
                F.lit(SENTINEL_TIME if f.name == EVENT_TIME[name] else None).cast(f.dataType).alias(f.name)
                for f in SCHEMAS[name].fields]).write.mode("append").parquet(folder)


@dataclass
class Job:
    """A job that can be started, and what reads its output.

    ``waits`` tells that output waits for the watermark; ``finish`` settles what is left of bounded inputs.
    """

    start: Callable[..., StreamingQuery]
    result: Callable[[], DataFrame]
    waits: bool = False
    finish: Callable[[], None] = lambda: None


def writing(out: DataFrame, folder: str, sink: Callable[[DataFrame, int], None] | str, mode: str = "append",
            fmt: str = "parquet", partition_by: str | None = None) -> Callable[..., StreamingQuery]:
    """Start function for a stream whose batches go to ``sink``: a function, or a folder of files."""

    def start(trigger: dict | None = None) -> StreamingQuery:
        w = out.writeStream.outputMode(mode).option("checkpointLocation", f"{folder}/checkpoint") \
            .trigger(**(trigger or {"availableNow": True}))
        if callable(sink):
            return w.foreachBatch(sink).start()
        return (w.partitionBy(partition_by) if partition_by else w).format(fmt).start(sink)
    return start


def staged(job: StagedJob, stream: DataFrame, result: Callable[[], DataFrame], flush: bool = True) -> Job:
    start = lambda trigger=None: job.start(stream, job.folder, trigger)
    return Job(start, result, finish=job.flush if flush else lambda: None)


def replayed(spark: SparkSession, tables: str, make: Callable[..., Job], folder: str | None = None) -> DataFrame:
    """Output of a job over a folder of tables. With the folder of an earlier run it goes on from there."""
    folder = folder or shared_folder(spark, make.__name__)
    inputs = EndingInputs(spark, tables, folder)
    job = make(spark, inputs, folder)
    run_until_idle(job.start())
    if job.waits:
        inputs.end()
        run_until_idle(job.start())
    job.finish()
    return job.result()


# ---- fraud alerts (staged: emit once window and look-ahead have closed) ----

ALERT_SCHEMA = ("transaction_id string, user_id string, amount decimal(10,2), fraud_reason string, "
                "risk_level string, detected_at timestamp")


def fraud_finalizer(accounts: DataFrame, size: str = fraud.VELOCITY_WINDOW, within: str = fraud.DUPLICATE_WITHIN):
    """Alerts for payments whose velocity window and duplicate look-ahead both closed in the band."""
    size_us, within_us = micros(size), micros(within)

    def finalize(job: StagedJob, lo, hi):
        rows = job.history(None if lo is None else lo - 2 * size_us - within_us,
                           None if hi is None else hi + within_us)
        scored = fraud.score_payments(rows, accounts, size, within)
        final_at = F.greatest(window_start_us("transaction_time", size) + F.lit(size_us),
                              epoch_us("transaction_time") + F.lit(within_us))
        return fraud.classify_fraud(scored.where(band(final_at, lo, hi)))
    return finalize


def start_fraud_alerts(spark: SparkSession, payments: DataFrame, accounts: DataFrame, folder: str) -> StagedJob:
    job = StagedJob(spark, folder, "transaction_time", "5 seconds", fraud_finalizer(accounts),
                    writer=lambda df, path, _: json_records(df, "transaction_id").write.mode("overwrite").json(path))
    return job


def fraud_alerts(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    job = start_fraud_alerts(spark, None, inputs.table("customer_accounts"), folder)
    return staged(job, inputs.stream("payment_transactions"), lambda: read_json_records(spark, job.output, ALERT_SCHEMA))


def run_fraud_alert_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, fraud_alerts)


# ---- payment features: a table that outcomes are filled into ---------------

def payment_feature_store(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    """Features of every payment, upserted by transaction_id, and again once its outcome is decided."""
    table = f"{folder}/table"
    sources = {"payment_transactions": "transaction_time", "payment_outcomes": "decided_at"}
    paid, decided = (inputs.stream(name).withColumns({"_src": F.lit(name), "_ts": F.col(ts)}) for name, ts in sources.items())

    def finalize(job: StagedJob, lo, hi):
        rows = job.history(None, hi)
        payments, outcomes = (rows.where(F.col("_src") == name).select(*SCHEMAS[name].fieldNames()) for name in sources)
        news = rows.where(band(epoch_us("_ts"), lo, hi)).select("transaction_id").distinct()
        return payment_features.payment_features(payments, outcomes, news, keep)

    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist())
        return kept[-1]

    def write(df: DataFrame, path: str, batch_id: int) -> None:
        try:
            upsert_snapshot(spark, table, df, ["transaction_id"], batch_id)
        finally:
            while kept:
                kept.pop().unpersist()

    job = StagedJob(spark, folder, "_ts", "5 seconds", finalize, writer=write, source="_src", sources=list(sources))
    return staged(job, paid.unionByName(decided, allowMissingColumns=True), lambda: read_snapshot(spark, table))


def run_payment_feature_store_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, payment_feature_store)


# ---- order ETL (upsert clean orders, publish issues) ----------------------

def order_etl_batch(spark: SparkSession, customers: DataFrame, products: DataFrame, folder: str):
    """foreachBatch body: enrich, publish issues, upsert the warehouse table."""
    warehouse = f"{folder}/warehouse"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        e = orders.enriched_orders(batch, customers, products).persist()
        issues = orders.data_quality_issues(e)
        json_records(issues, "order_id").write.mode("overwrite").json(f"{folder}/issues/batch_id={batch_id}")
        clean = orders.clean_orders(e)
        upsert_snapshot(spark, warehouse, clean, ["order_id"], batch_id, lambda rows: keep_last(
            rows, ["order_id"], [F.col("order_timestamp"), F.col("order_status")]))
        e.unpersist()
    return on_batch


def order_etl(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    body = order_etl_batch(spark, inputs.table("customer_accounts"), inputs.table("product_catalog"), folder)
    return Job(writing(inputs.stream("order_events"), folder, body), lambda: read_snapshot(spark, f"{folder}/warehouse"))


def run_order_etl_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, order_etl)


# ---- sales dashboard (native windowed aggregation, append) ----------------

DASHBOARD_SCHEMA = ("metric_name string, dimension_key string, dimension_value string, metric_value decimal(20,2), "
                    "metric_count bigint, window_start timestamp, window_end timestamp, updated_at timestamp")


def dashboard_metrics(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    out = sales.dashboard_metrics(inputs.stream("payment_transactions").withWatermark("transaction_time", "5 seconds"),
                                  pre_aggregate=False)
    return Job(writing(out, folder, f"{folder}/table"), lambda: spark.read.schema(DASHBOARD_SCHEMA).parquet(f"{folder}/table"),
               waits=True)


def run_dashboard_metrics_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, dashboard_metrics)


# ---- sensor alerts (stream-static lookups, windowed counts) ---------------

SENSOR_ALERT_SCHEMA = ("alert_id string, device_id string, device_name string, sensor_type string, "
                       "alert_type string, severity string, current_value double, expected_range string, "
                       "message string, created_at timestamp")


def sensor_alerts(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    readings = inputs.stream("sensor_readings").withWatermark("reading_timestamp", "5 seconds")
    alerts = iot.sensor_alerts(iot.sensor_violations(readings, inputs.table("devices"), inputs.table("sensor_thresholds")))
    return Job(writing(json_records(alerts, "alert_id"), folder, f"{folder}/alerts", fmt="json"),
               lambda: read_json_records(spark, f"{folder}/alerts", SENSOR_ALERT_SCHEMA), waits=True)


def run_sensor_alert_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, sensor_alerts)


# ---- clickstream deduplication (state bounded by the watermark) -----------

def run_drop_repeat_events_job(spark: SparkSession, tables: str, delay: str = "3 hours") -> DataFrame:
    folder = shared_folder(spark, "drop_repeat_events")
    src = replay(spark, tables, "web_events").withWatermark("event_timestamp", delay)
    out = src.dropDuplicatesWithinWatermark(["event_id"])
    q = out.writeStream.queryName("drop_repeat_events").format("parquet").option("path", f"{folder}/events") \
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    run_until_idle(q)
    return spark.read.schema(SCHEMAS["web_events"]).parquet(f"{folder}/events")


# ---- word count (running counts, upserted by word) ------------------------

def word_count(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    upsert = _upsert_each_batch(spark, f"{folder}/counts", ["word"])
    return Job(writing(apps.word_count(inputs.stream("topic_records")), folder, upsert, "update"),
               lambda: read_snapshot(spark, f"{folder}/counts"))


def run_word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, word_count)


# ---- service anomalies (staged: emit once both windows closed) -----------

SERVICE_ALERT_SCHEMA = ("alert_id string, service_name string, endpoint string, anomaly_type string, severity string, "
                        "current_value double, baseline_value double, deviation_score double, "
                        "window_start timestamp, baseline_window_start timestamp, detected_at timestamp")


def service_finalizer(current: str = "1 minute", baseline: str = services.BASELINE_SIZE):
    cur_us, base_us = micros(current), micros(baseline)

    def finalize(job: StagedJob, lo, hi):
        rows = job.history(None if lo is None else lo - 2 * base_us - 5 * cur_us, hi)
        alerts = services.anomaly_alerts(services.anomaly_detection(
            services.current_metrics(rows, current), services.baseline_metrics(rows)))
        final_at = F.greatest(epoch_us("window_start") + F.lit(cur_us),
                              epoch_us("baseline_window_start") + F.lit(base_us))
        return alerts.where(band(final_at, lo, hi))
    return finalize


def service_anomalies(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    job = StagedJob(spark, folder, "timestamp", "5 seconds", service_finalizer(),
                    writer=lambda df, path, _: json_records(df, "alert_id").write.mode("overwrite").json(path))
    return staged(job, inputs.stream("app_metrics"), lambda: read_json_records(spark, job.output, SERVICE_ALERT_SCHEMA))


def run_service_anomaly_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, service_anomalies)


# ---- clickstream: sessions close after the inactivity gap (session windows) -

CART_ALERT_SCHEMA = ("alert_id string, user_id string, session_id string, session_start timestamp, "
                     "products_in_cart bigint, minutes_abandoned bigint, alert_timestamp timestamp")


def _closed_session_stream(inputs: Inputs) -> DataFrame:
    """Browsing sessions emitted by Spark's session window once their gap has expired."""
    clicks = inputs.stream("web_events").withWatermark("event_timestamp", "10 seconds")
    return clickstream.streaming_session_summaries(clicks, clickstream.SESSION_GAP)


def cart_alerts(spark: SparkSession, inputs: Inputs, folder: str, as_of=clickstream.AS_OF) -> Job:
    """One alert per abandoned session, decided when the session closes."""

    def body(batch: DataFrame, batch_id: int) -> None:
        alerts = clickstream.abandonment_alerts(clickstream.abandoned_carts(batch, as_of))
        json_records(alerts, "alert_id").write.mode("overwrite").json(f"{folder}/alerts/batch_id={batch_id}")

    return Job(writing(_closed_session_stream(inputs), folder, body),
               lambda: read_json_records(spark, f"{folder}/alerts", CART_ALERT_SCHEMA), waits=True)


def run_cart_abandonment_alert_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, cart_alerts)


def funnel_analytics(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    """Closed sessions are stored by start hour; the hourly rows of the hours they
    start in are recomputed from the stored sessions and upserted."""
    closed_dir, table = f"{folder}/closed_sessions", f"{folder}/funnel"

    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_day", F.to_date(F.date_trunc("day", "session_start"))).persist()
        batch.repartitionByRange(spark.sparkContext.defaultParallelism, "session_start") \
            .write.mode("overwrite").partitionBy("_day").parquet(f"{closed_dir}/batch_id={batch_id}")
        hours = batch.select(F.date_trunc("hour", "session_start").alias("_h"), "_day").distinct()
        days = [r._day for r in hours.select("_day").distinct().collect()]
        batch.unpersist()
        if not days:
            return
        closed = spark.read.parquet(closed_dir).where(F.col("_day").isin(days))
        closed = closed.join(hours, (F.date_trunc("hour", closed["session_start"]) == hours["_h"])
                             & (closed["_day"] == hours["_day"]), "left_semi").drop("_day", "batch_id")
        rows = clickstream.funnel_analytics(clickstream.funnel_metrics(clickstream.session_funnel_rows(closed)))
        upsert_snapshot(spark, table, rows, ["metric_name", "window_start"], batch_id)

    return Job(writing(_closed_session_stream(inputs), folder, body), lambda: read_snapshot(spark, table), waits=True)


def run_funnel_analytics_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, funnel_analytics)


# ---- keyed tables kept current: inventory, reorders, equipment, customers --

def keyed(job: KeyedUpsertJob, stream: DataFrame, result: Callable[[], DataFrame] | None = None) -> Job:
    return staged(job, stream, result or job.current, flush=False)


def inventory_dashboard(spark: SparkSession, inputs: Inputs, folder: str, as_of=inventory.AS_OF) -> Job:
    products, keys = inputs.table("product_catalog"), ["warehouse_id", "product_id"]
    upd = lambda job, batch, _: inventory.inventory_dashboard(job.history_of(batch, keys), products, as_of)
    return keyed(KeyedUpsertJob(spark, folder, "transaction_timestamp", keys, upd), inputs.stream("inventory_moves"))


def run_inventory_dashboard_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, inventory_dashboard)


REORDER_ALERT_SCHEMA = ("alert_id string, warehouse_id string, warehouse_name string, product_id string, "
                        "product_name string, current_stock bigint, min_stock_level int, recommended_quantity int, "
                        "days_until_stockout double, priority string, created_at timestamp")


def reorder_alerts(spark: SparkSession, inputs: Inputs, folder: str, as_of=inventory.AS_OF) -> Job:
    """Alerts are appended only when a pair's priority changes; the result is each pair's latest alert
    for pairs that still need a reorder."""
    products, warehouses = inputs.table("product_catalog"), inputs.table("warehouses")
    keys = ["warehouse_id", "product_id"]

    def upd(job: KeyedUpsertJob, batch: DataFrame, batch_id: int) -> DataFrame:
        touched = batch.select(*keys).distinct()
        recs = inventory.reorder_alerts(inventory.reorder_recommendations(
            job.history_of(batch, keys), products, warehouses, as_of), as_of)
        now = null_safe_join(touched, recs.select(*keys, "priority"), keys, "left")
        try:
            before = job.current(batch_id).select(*keys, F.col("priority").alias("_old"))
            now = null_safe_join(now, before, keys, "left")
        except FileNotFoundError:
            now = now.withColumn("_old", F.lit(None).cast("string"))
        changed = now.where(F.col("priority").isNotNull() & ~F.col("priority").eqNullSafe(F.col("_old")))
        alerts = null_safe_join(recs, changed.select(*keys), keys)
        json_records(alerts, "alert_id").write.mode("overwrite").json(f"{folder}/alerts/batch_id={batch_id}")
        return now.select(*keys, "priority")

    job = KeyedUpsertJob(spark, folder, "transaction_timestamp", keys, upd)

    def latest_alerts() -> DataFrame:
        log = spark.read.schema("key string, value string").json(f"{folder}/alerts")
        alerts = log.select(F.from_json("value", REORDER_ALERT_SCHEMA, JSON_OPTIONS).alias("r"), "batch_id").select("r.*", "batch_id")
        latest = keep_last(alerts, keys, [F.col("batch_id")]).drop("batch_id")
        return null_safe_join(latest, job.current().where(F.col("priority").isNotNull()).select(*keys), keys)

    return keyed(job, inputs.stream("inventory_moves"), latest_alerts)


def run_reorder_alert_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, reorder_alerts)


def device_outages(spark: SparkSession, inputs: Inputs, folder: str, as_of: str = iot.OUTAGES_AS_OF,
                   limit: str = iot.SILENT_AFTER, delay: str = "5 seconds") -> Job:
    """One alert when a device has been silent for too long, whether or not it sends again, and a record when it is back."""
    found = silent_devices(inputs.stream("sensor_readings").withWatermark("reading_timestamp", delay), limit)

    def outages() -> DataFrame:
        told = read_json_records(spark, f"{folder}/alerts", "device_id string, silent_from timestamp, back_at timestamp")
        known = F.col("back_at").isNotNull() | (epoch_us("silent_from") + micros(limit) < epoch_us(F.lit(as_of).cast("timestamp")))
        return told.groupBy("device_id", "silent_from").agg(F.max("back_at").alias("back_at")).where(known)

    return Job(writing(json_records(found, "device_id"), folder, f"{folder}/alerts", fmt="json"), outages, waits=True)


def run_device_outage_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, device_outages)


def equipment_health(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    devices, thresholds = inputs.table("devices"), inputs.table("sensor_thresholds")

    def upd(job: KeyedUpsertJob, batch: DataFrame, _: int) -> DataFrame:
        assets = batch.select("device_id").distinct().join(devices.select("device_id", "asset_id"), "device_id") \
            .select("asset_id").distinct()
        asset_devices = devices.join(assets, "asset_id", "left_semi").select("device_id")
        r = job.history_of(asset_devices, ["device_id"])
        health = iot.equipment_health(iot.sensor_statistics(r), devices, iot.sensor_violations(r, devices, thresholds))
        return iot.equipment_status(health)

    return keyed(KeyedUpsertJob(spark, folder, "reading_timestamp", ["asset_id"], upd), inputs.stream("sensor_readings"))


def run_equipment_health_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, equipment_health)


def customer_360(spark: SparkSession, inputs: Inputs, folder: str, as_of=customers.AS_OF) -> Job:
    """Web, payment and ticket streams unioned into one activity stream; each batch
    recomputes the 360 rows of the customers it touched."""
    web = inputs.stream("web_events").withWatermark("event_timestamp", "10 seconds") \
        .withColumn("_src", F.lit("web")).withColumn("_cust", F.col("user_id")).withColumn("_ts", F.col("event_timestamp"))
    pay = inputs.stream("payment_transactions").withWatermark("transaction_time", "10 seconds") \
        .withColumn("_src", F.lit("pay")).withColumn("_cust", F.col("user_id")).withColumn("_ts", F.col("transaction_time"))
    tix = tickets.decode_support_tickets(inputs.stream("topic_records")) \
        .withWatermark("record_time", "10 seconds") \
        .withColumn("_src", F.lit("ticket")).withColumn("_cust", F.col("customer_id")).withColumn("_ts", F.col("record_time"))
    cols = {"web": SCHEMAS["web_events"].fieldNames(), "pay": SCHEMAS["payment_transactions"].fieldNames(),
            "ticket": [c for c in tix.columns if not c.startswith("_")]}

    def part(h: DataFrame, src: str) -> DataFrame:
        return h.where(F.col("_src") == src).select(*cols[src])

    def upd(job: KeyedUpsertJob, batch: DataFrame, _: int) -> DataFrame:
        touched = batch.where(F.col("_cust").isNotNull()).select("_cust").distinct()
        h = job.history().join(touched, "_cust", "left_semi")
        w = customers.customer_web_activity(part(h, "web"), as_of)
        t = customers.customer_transaction_summary(part(h, "pay"))
        s = tickets.customer_support_summary(part(h, "ticket"))
        return customers.customer_360(w, t, s, as_of)

    stream = web.unionByName(pay, allowMissingColumns=True).unionByName(tix, allowMissingColumns=True)
    return keyed(KeyedUpsertJob(spark, folder, "_ts", ["customer_id"], upd), stream)


def run_customer_360_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, customer_360)


# ---- keyed windowed counts and changelog tables ---------------------------

def _upsert_each_batch(spark: SparkSession, table: str, keys, prepare=None):
    def body(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(spark, table, prepare(batch) if prepare else batch, keys, batch_id)
    return body


def anomalous_users(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    """Windowed click counts in update mode, upserted by (username, window_start)."""
    out = clickstream.anomalous_users(inputs.stream("web_events").withWatermark("event_timestamp", "10 seconds"))
    upsert = _upsert_each_batch(spark, f"{folder}/table", ["username", "window_start"])
    return Job(writing(out, folder, upsert, "update"), lambda: read_snapshot(spark, f"{folder}/table"))


def run_anomalous_users_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, anomalous_users)


def _merge_latest(spark: SparkSession, table: str, keys, order):
    """foreachBatch body: keep, per key, the newest of the stored row and the batch's rows."""
    def body(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(spark, table, batch, keys, batch_id, lambda rows: keep_last(rows, keys, order))
    return body


def profile_changelog(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    """The profile table kept by upserts; deletes are stored as tombstones (so an
    older record arriving later cannot bring a profile back) and hidden when read."""
    order = [F.col("timestamp"), F.col("offset"), F.col("partition")]
    merge = _merge_latest(spark, f"{folder}/table", ["user_id"], order)

    def current() -> DataFrame:
        kept = read_snapshot(spark, f"{folder}/table").where(~F.col("deleted"))
        return kept.select("user_id", "region", F.col("timestamp").alias("updated_at"))

    return Job(writing(profiles.profile_versions(inputs.stream("topic_records")), folder, merge), current)


def run_profile_changelog_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, profile_changelog)


def region_counts(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    """Profiles per region, corrected by the old and the new region of every profile that a batch changes."""
    users, counts, total = f"{folder}/users", f"{folder}/table", F.sum("profile_count").alias("profile_count")
    merge = _merge_latest(spark, users, ["user_id"], [F.col("timestamp"), F.col("offset"), F.col("partition")])

    def body(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        moved = snapshot_changes(spark, users, batch_id).where(~F.col("deleted")).withColumnRenamed("change", "profile_count")
        upsert_snapshot(spark, counts, moved.groupBy("region").agg(total).where("profile_count != 0"), ["region"], batch_id,
                        lambda rows: rows.groupBy("region").agg(total))

    return Job(writing(profiles.profile_versions(inputs.stream("topic_records")), folder, body),
               lambda: read_snapshot(spark, counts).where("profile_count > 0"))


def run_region_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, region_counts)


def orders_materialized(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    """Current order states kept by upserts keyed by order_id (look up with orders.lookup_orders)."""
    rows = inputs.stream("order_events").select("order_id", "customer_id", F.col("order_status").alias("state"),
                                                F.col("order_timestamp").alias("updated_at"))
    merge = _merge_latest(spark, f"{folder}/table", ["order_id"], [F.col("updated_at"), F.col("state")])
    # The row that ends bounded inputs has no order.
    return Job(writing(rows.where("order_id is not null"), folder, merge), lambda: read_snapshot(spark, f"{folder}/table"))


def run_orders_materialized_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, orders_materialized)


# ---- order fulfilment: a table of steps, and alerts from timers -----------

def order_fulfilment(spark: SparkSession, inputs: Inputs, folder: str, as_of: str = orders.FULFILMENT_AS_OF) -> Job:
    """Times of every order's steps, upserted by order_id; late events correct them."""
    table = f"{folder}/table"

    def body(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(spark, table, orders.order_steps(batch.where("order_id is not null")), ["order_id"], batch_id,
                        lambda rows: rows.groupBy("order_id").agg(*[F.min(c).alias(c) for c in orders.ORDER_STEPS]))

    return Job(writing(inputs.stream("order_events"), folder, body),
               lambda: orders.fulfilment_status(read_snapshot(spark, table), as_of))


def late_order_alerts(spark: SparkSession, inputs: Inputs, folder: str, delay: str = "10 seconds") -> Job:
    """One alert per order and missed limit, sent when time is up, whether or not the order is heard of again.

    Events that come more than ``delay`` behind others may miss their order's deadline; the table above corrects itself.
    """
    alerts = late_orders(inputs.stream("order_events").withWatermark("order_timestamp", delay))
    return Job(writing(json_records(alerts, "order_id"), folder, f"{folder}/alerts", fmt="json"),
               lambda: read_json_records(spark, f"{folder}/alerts", "order_id string, late string, created_at timestamp"),
               waits=True)


def run_order_fulfilment_job(spark: SparkSession, tables: str) -> DataFrame:
    """Runs both; returns the table. The alerts lie in a folder of their own."""
    replayed(spark, tables, late_order_alerts)
    return replayed(spark, tables, order_fulfilment)


# ---- views by region: as-of region at view time, windows upserted when closed

def views_by_region(spark: SparkSession, inputs: Inputs, folder: str, size: str = "5 minutes", slide: str = "1 minute") -> Job:
    table = f"{folder}/table"
    size_us = micros(size)
    web = inputs.stream("web_events").withColumn("_src", F.lit("view")).withColumn("_ts", F.col("event_timestamp"))
    prof = inputs.stream("topic_records").where(F.col("topic") == profiles.PROFILE_TOPIC) \
        .withColumn("_src", F.lit("profile")).withColumn("_ts", F.col("timestamp"))
    web_cols, rec_cols = SCHEMAS["web_events"].fieldNames(), SCHEMAS["topic_records"].fieldNames()

    def finalize(job: StagedJob, lo, hi):
        views = job.history(None if lo is None else lo - size_us, hi).where(F.col("_src") == "view").select(*web_cols)
        recs = job.history(None, hi).where(F.col("_src") == "profile").select(*rec_cols)
        counts = profiles.views_by_region(profiles.page_views_with_region(views, recs), size, slide)
        return counts.where(band(epoch_us("window_end"), lo, hi))

    write = lambda df, path, batch_id: upsert_snapshot(spark, table, df, ["region", "window_start"], batch_id)
    job = StagedJob(spark, folder, "_ts", "5 seconds", finalize, writer=write, source="_src",
                    sources=["view", "profile"])
    return staged(job, web.unionByName(prof, allowMissingColumns=True), lambda: read_snapshot(spark, table))


def run_views_by_region_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, views_by_region)


# ---- topic decoding with a quarantine -------------------------------------

def support_tickets(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    """Valid ticket records to a table, invalid ones (with their raw value) to a quarantine
    table, and the invalid count per micro-batch to a metrics table."""

    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tickets.decode_support_tickets(batch).write.mode("overwrite").parquet(f"{folder}/tickets/batch_id={batch_id}")
        bad = tickets.ticket_quarantine(batch)
        bad.write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")
        bad.agg(F.count("*").alias("invalid_records")).write.mode("overwrite") \
            .json(f"{folder}/metrics/batch_id={batch_id}")
        batch.unpersist()

    return Job(writing(inputs.stream("topic_records"), folder, body), lambda: spark.read.parquet(f"{folder}/tickets").drop("batch_id"))


def run_decode_support_tickets_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, support_tickets)


def avro_upgrade(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    """Avro records in the newest version of their schemas; damaged ones go unchanged to a quarantine table.

    Schemas are looked up again for every batch, so new versions count from the next one on.
    """
    columns = SCHEMAS["avro_records"].fieldNames()

    def body(batch: DataFrame, batch_id: int) -> None:
        renewed = renew_records(batch, read_registry(inputs.table("avro_records"))).persist()
        for table, rows in (("records", "damage is null"), ("quarantine", "damage is not null")):
            renewed.filter(rows).select(*columns).write.mode("overwrite").parquet(f"{folder}/{table}/batch_id={batch_id}")
        renewed.unpersist()

    return Job(writing(inputs.stream("avro_records"), folder, body), lambda: spark.read.parquet(f"{folder}/records").drop("batch_id"))


def run_avro_upgrade_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, avro_upgrade)


# ---- chat: requests, replies and response correlation ----------------------

def chat_requests(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    out = chat.prepare_queries(inputs.stream("topic_records"))
    return Job(writing(out, folder, f"{folder}/requests"), lambda: spark.read.schema(out.schema).parquet(f"{folder}/requests"))


def run_prepare_queries_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, chat_requests)


def rule_replies(spark: SparkSession, inputs: Inputs, folder: str) -> Job:
    """Conversation log rows appended to a table and replies published as JSON keyed by query_id."""
    log = chat.rule_reply_rows(chat.prepare_queries(inputs.stream("topic_records")))

    def body(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("overwrite").parquet(f"{folder}/log/batch_id={batch_id}")
        json_records(batch.select("query_id", F.col("bot_response").alias("response"), "bot_name", "timestamp"),
                     "query_id").write.mode("overwrite").json(f"{folder}/replies/batch_id={batch_id}")
        batch.unpersist()

    return Job(writing(log, folder, body), lambda: spark.read.parquet(f"{folder}/log").drop("batch_id"))


def run_rule_reply_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, rule_replies)


def matched_responses(spark: SparkSession, inputs: Inputs, folder: str, timeout: str = "300 seconds") -> Job:
    """Requests and responses from one topic stream; a request's outcome is final (answered
    or timed out) once the watermark passes its record time plus the timeout."""
    t_us = micros(timeout)

    def finalize(job: StagedJob, lo, hi):
        recs = job.history(None if lo is None else lo - t_us, hi)
        req = chat.prepare_queries(recs)
        done = req.where(band(epoch_us("record_time") + F.lit(t_us), lo, hi))
        return chat.correlate_responses(done, chat.responses(recs), timeout)

    job = StagedJob(spark, folder, "timestamp", "5 seconds", finalize, source="topic",
                    sources=[chat.INPUT_TOPIC, chat.OUTPUT_TOPIC])
    src = inputs.stream("topic_records").where(F.col("topic").isin(chat.INPUT_TOPIC, chat.OUTPUT_TOPIC))
    return staged(job, src, lambda: spark.read.parquet(job.output).drop("batch_id"))


def run_correlate_responses_job(spark: SparkSession, tables: str) -> DataFrame:
    return replayed(spark, tables, matched_responses)


# ---- order streams: interval joins and routing ------------------------------

def _order_interval_job(spark, tables, name, status, within, select):
    folder = shared_folder(spark, name)
    o = replay(spark, tables, "order_events").where(F.col("order_status") == "CREATED") \
        .withWatermark("order_timestamp", "10 seconds").alias("o")
    s = replay(spark, tables, "order_events").where(F.col("order_status") == status) \
        .withWatermark("order_timestamp", "10 seconds").alias("s")
    w = F.expr(f"INTERVAL {within}")
    cond = (F.col("o.order_id") == F.col("s.order_id")) & \
        (F.col("s.order_timestamp") >= F.col("o.order_timestamp") - w) & \
        (F.col("s.order_timestamp") <= F.col("o.order_timestamp") + w)
    out = o.join(s, cond, "inner").select(*select)
    q = out.writeStream.queryName(name).format("parquet").outputMode("append").option("path", f"{folder}/pairs") \
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    run_until_idle(q)
    return spark.read.schema(out.schema).parquet(f"{folder}/pairs")


def run_payment_interval_join_job(spark: SparkSession, tables: str) -> DataFrame:
    return _order_interval_job(spark, tables, "payment_interval_join", "PAID", "5 minutes", [
        F.col("o.order_id").alias("order_id"), (F.col("o.quantity") * F.col("o.unit_price")).alias("amount"),
        F.col("o.order_timestamp").alias("created_at"), F.col("s.order_timestamp").alias("paid_at")])


def run_shipment_interval_join_job(spark: SparkSession, tables: str) -> DataFrame:
    return _order_interval_job(spark, tables, "shipment_interval_join", "SHIPPED", "1 hour", [
        F.col("o.order_id").alias("order_id"), F.col("o.customer_id").alias("customer_id"),
        F.col("o.order_timestamp").alias("created_at"), F.col("s.order_timestamp").alias("shipped_at")])


def run_route_order_events_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each branch written to its own folder (branch=<name>) of one routed table."""
    folder = shared_folder(spark, "route_order_events")
    out = orders.route_order_events(replay(spark, tables, "order_events"))
    q = out.writeStream.queryName("route_order_events").format("parquet").partitionBy("branch") \
        .option("path", f"{folder}/routed").option("checkpointLocation", f"{folder}/checkpoint") \
        .trigger(availableNow=True).start()
    run_until_idle(q)
    return spark.read.schema(out.schema).parquet(f"{folder}/routed").select(*out.columns)


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows a finished query's stateful operators dropped as late, over its recent progress."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators:
            total += (op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict)
                      else getattr(op, "numRowsDroppedByWatermark", 0))
    return total
