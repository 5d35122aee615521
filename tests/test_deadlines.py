"""Keyed state and timers: alerts without a further event, once, also after a restart, and state that expires."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans import orders
from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.streaming import jobs
from tidewater.streaming.deadlines import keyed_process
from tidewater.streaming.runner import run_until_idle

NOON = dt.datetime(2025, 11, 1, 12, tzinfo=dt.timezone.utc)


def test_alerts_come_once_and_without_a_further_event(spark, tmp_path):
    tables, state = str(tmp_path / "t"), str(tmp_path / "s")

    def feed(*steps):
        rows = [(order, "c", "p", 1, None, status, NOON + dt.timedelta(minutes=m)) for order, status, m in steps]
        spark.createDataFrame(rows, SCHEMAS["order_events"]).coalesce(1).write.mode("append").parquet(f"{tables}/order_events.parquet")
        job = jobs.late_order_alerts(spark, jobs.Inputs(spark, tables), state)
        run_until_idle(job.start())
        return sorted((r.order_id, r.late, r.created_at.minute) for r in job.result().collect())

    assert feed(("silent", "CREATED", 0), ("quick", "created", 1), ("quick", "PAID", 4), ("slow", "CREATED", 2)) == []
    assert feed(("slow", "PAID", 8), ("dropped", "CREATED", 8), ("dropped", "CANCELLED", 9)) == [("silent", "paid", 0), ("slow", "paid", 2)]
    late = [("silent", "paid", 0), ("silent", "shipped", 0), ("slow", "paid", 2), ("slow", "shipped", 2), ("quick", "shipped", 1)]
    assert feed(("later", "CREATED", 70)) == sorted(late)
    assert feed(("later", "PAID", 71), ("later", "SHIPPED", 72), ("much later", "CANCELLED", 9000)) == sorted(late)


def test_alerts_equal_the_late_flags(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "order_events").repartition(1).sortWithinPartitions("order_timestamp")
    events.write.parquet(f"{tmp_path}/order_events.parquet")
    alerts = jobs.replayed(spark, str(tmp_path), jobs.late_order_alerts)
    status = orders.order_fulfilment(events, "2100-01-01 00:00:00 UTC")
    assert alerts.count() == alerts.select("order_id", "late").distinct().count() > 100
    for late, flag in (("paid", "payment_late"), ("shipped", "shipment_late")):
        got, want = alerts.filter(F.col("late") == late).select("order_id"), status.filter(flag).select("order_id")
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_many_orders_share_few_states(spark, tmp_path):
    rows = [(f"order {i}", "c", "p", 1, None, "CREATED", NOON + dt.timedelta(seconds=i)) for i in range(3000)]
    tables, state = str(tmp_path / "t"), str(tmp_path / "s")
    spark.createDataFrame(rows, SCHEMAS["order_events"]).coalesce(1).write.parquet(f"{tables}/order_events.parquet")
    job = jobs.late_order_alerts(spark, jobs.Inputs(spark, tables), state)
    query = job.start()
    run_until_idle(query)
    # The watermark stands at 2989 s, so limits of 300 s have passed for the first 2689 orders.
    assert {(r.order_id, r.late) for r in job.result().collect()} == {(f"order {i}", "paid") for i in range(2689)}
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 1024


def test_a_users_own_processor_forgets_expired_keys(spark, tmp_path):
    def count(key, rows, state, watermark_ms):
        """Rows per key until ten minutes pass without any."""
        if rows is None:
            return [{"k": key[0], "n": state["n"]}], None, None
        last = int(rows["t"].max().timestamp() * 1000)
        return [], {"n": len(rows) + (state["n"] if state else 0)}, last + 600_000

    def feed(*rows):
        made = [(k, NOON + dt.timedelta(minutes=m)) for k, m in rows]
        spark.createDataFrame(made, "k string, t timestamp").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema("k string, t timestamp").parquet(f"{tmp_path}/in").withWatermark("t", "0 seconds")
        run_until_idle(keyed_process(stream, ["k"], count, "k string, n long", "n long").writeStream.format("parquet")
                       .option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start(f"{tmp_path}/out"), 100)
        return sorted((r.k, r.n) for r in spark.read.schema("k string, n long").parquet(f"{tmp_path}/out").collect())

    assert feed(("a", 0), ("a", 1), ("b", 5)) == []
    assert feed(("b", 12)) == [("a", 2)]
    # The count of a starts anew, as its state was forgotten.
    assert feed(("a", 13), ("c", 60)) == [("a", 1), ("a", 2), ("b", 2)]


def test_a_silent_device_gives_one_alert_before_it_is_back(spark, tmp_path):
    tables, state = str(tmp_path / "t"), str(tmp_path / "s")

    def feed(*readings):
        rows = [(device, "T", None, "C", None, "a", NOON + dt.timedelta(minutes=m)) for device, m in readings]
        spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).coalesce(1).write.mode("append").parquet(f"{tables}/sensor_readings.parquet")
        job = jobs.device_outages(spark, jobs.Inputs(spark, tables), state)
        run_until_idle(job.start())
        return sorted((r.device_id, r.silent_from.minute, r.back_at and r.back_at.minute) for r in job.result().collect())

    assert feed(("d", 0), ("e", 9)) == []
    assert feed(("e", 10), ("e", 12)) == [("d", 0, None)]
    assert feed(("d", 15), ("e", 20), ("e", 22)) == [("d", 0, 15)]
    assert len(spark.read.json(f"{state}/alerts").collect()) == 2
