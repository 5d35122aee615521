"""Service health: per-minute metrics against rolling 30-minute baselines.

An error is a response with status code 500 or above (a null code is not an
error). Null latencies count as requests but are ignored by means,
deviations and percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.statistics import deviation_of_sums
from tidewater.functions.time import epoch_seconds, tumble_start
from tidewater.operators.sessions import assign_sessions, null_safe_join
from tidewater.operators.windows import assign_windows, hop_mergeable, tumble
from tidewater.sources.tables import read_table

KEYS = ["service_name", "endpoint"]
BASELINE_SIZE, BASELINE_SLIDE = "30 minutes", "5 minutes"


def _is_error():
    return F.coalesce(F.col("status_code") >= 500, F.lit(False))


def current_metrics(metrics: DataFrame, size: str = "1 minute") -> DataFrame:
    """Requests, mean latency, errors and error rate per endpoint and minute."""
    out = tumble(metrics, "timestamp", size, KEYS, [
        F.count("*").alias("current_request_count"),
        F.avg(F.col("response_time_ms").cast("double")).alias("current_avg_response_time"),
        F.count_if(_is_error()).alias("current_error_count")])
    return out.select(*KEYS, "window_start", "window_end", "current_request_count", "current_avg_response_time",
                      "current_error_count",
                      (F.col("current_error_count") / F.col("current_request_count")).alias("current_error_rate"))


def baseline_metrics(metrics: DataFrame, size: str = BASELINE_SIZE, slide: str = BASELINE_SLIDE) -> DataFrame:
    """Traffic, latency mean, deviation, p95, p99 and error rate per sliding window."""
    # Latencies are whole milliseconds: slots count the requests of each, which is all that percentiles need.
    ms, requests = F.col("response_time_ms"), F.col("_requests")
    n, total = F.sum(F.when(ms.isNotNull(), requests)), F.sum(ms * requests)
    squares = F.sum(ms.cast("decimal(10,0)") * ms.cast("decimal(10,0)") * requests.cast("decimal(12,0)"))
    out = hop_mergeable(metrics, "timestamp", size, slide, KEYS, apart=["response_time_ms"], partial=[
        F.count("*").alias("_requests"), F.count_if(_is_error()).alias("_errors")], final=[
        F.sum(requests).alias("request_count"),
        (total / n).alias("avg_response_time"),
        deviation_of_sums(n, total, squares).alias("stddev_response_time"),
        F.percentile(ms.cast("double"), 0.95, requests).alias("p95_response_time"),
        F.percentile(ms.cast("double"), 0.99, requests).alias("p99_response_time"),
        F.sum("_errors").alias("error_count")])
    return out.select(*KEYS, "window_start", "window_end", "request_count", "avg_response_time",
                      "stddev_response_time", "p95_response_time", "p99_response_time", "error_count",
                      (F.col("error_count") / F.col("request_count")).alias("error_rate"))


def anomaly_detection(current: DataFrame, baseline: DataFrame, size: str = BASELINE_SIZE,
                      slide: str = BASELINE_SLIDE) -> DataFrame:
    """Each minute against every baseline window containing it (both ends included).

    The range condition becomes an equi-join: each minute row is copied to
    the baseline starts that can contain it.
    """
    cur = current.select(*KEYS, F.col("window_start").alias("_cur_ws"),
                         *[x for x in current.columns if x.startswith("current_")])
    c = assign_windows(cur, "_cur_ws", size, slide, inclusive_end=True) \
        .withColumnRenamed("window_start", "baseline_window_start").drop("window_end")
    b = baseline.select(*KEYS, F.col("window_start").alias("baseline_window_start"),
                        F.col("avg_response_time").alias("baseline_avg"),
                        F.col("stddev_response_time").alias("baseline_stddev"),
                        F.col("error_rate").alias("baseline_error_rate"),
                        F.col("request_count").alias("_b_count"))
    j = c.join(b, KEYS + ["baseline_window_start"])
    sd = F.col("baseline_stddev")
    z = F.when(sd.isNotNull() & (sd != 0), (F.col("current_avg_response_time") - F.col("baseline_avg")) / sd)
    j = j.withColumn("response_time_zscore", z)
    return j.select(
        *KEYS, F.col("_cur_ws").alias("window_start"), "baseline_window_start", "current_avg_response_time",
        "baseline_avg", "baseline_stddev", "current_error_rate", "baseline_error_rate", "response_time_zscore",
        F.coalesce(F.abs(z) > 3, F.lit(False)).alias("is_latency_anomaly"),
        F.coalesce((F.col("current_error_rate") > 2 * F.col("baseline_error_rate"))
                   & (F.col("current_error_rate") > 0.05), F.lit(False)).alias("is_error_rate_anomaly"),
        F.coalesce(F.col("current_request_count") < 0.3 * F.col("_b_count"), F.lit(False))
        .alias("is_traffic_drop_anomaly"))


def anomaly_alerts(detected: DataFrame) -> DataFrame:
    """One alert per flagged (minute, baseline) pair."""
    z, rate = F.col("response_time_zscore"), F.col("current_error_rate")
    lat, err = F.col("is_latency_anomaly"), F.col("is_error_rate_anomaly")
    kind = (F.when(lat, "LATENCY_SPIKE").when(err, "ERROR_RATE_SPIKE")
            .when(F.col("is_traffic_drop_anomaly"), "TRAFFIC_DROP"))
    severity = (F.when(F.coalesce(F.abs(z) > 5, F.lit(False)) | (rate > 0.2), "CRITICAL")
                .when(F.coalesce(F.abs(z) > 3, F.lit(False)) | (rate > 0.1), "HIGH").otherwise("MEDIUM"))
    cur = (F.when(lat, F.col("current_avg_response_time")).when(err, rate * 100).otherwise(F.lit(0.0)))
    base = (F.when(lat, F.col("baseline_avg")).when(err, F.col("baseline_error_rate") * 100).otherwise(F.lit(0.0)))
    out = detected.withColumn("anomaly_type", kind).where(F.col("anomaly_type").isNotNull())
    alert_id = F.concat_ws("-", "service_name", "endpoint", epoch_seconds("window_start").cast("string"))
    return out.select(alert_id.alias("alert_id"), *KEYS, "anomaly_type", severity.alias("severity"),
                      cur.cast("double").alias("current_value"), base.cast("double").alias("baseline_value"),
                      F.abs(z).alias("deviation_score"), "window_start", "baseline_window_start",
                      F.current_timestamp().alias("detected_at"))


def approx_latency_percentiles(metrics: DataFrame, size: str = "1 hour", accuracy: int = 10000) -> DataFrame:
    """Approximate hourly p50, p95 and p99 latency per endpoint (rank error at most n/accuracy)."""
    m = metrics.where(F.col("response_time_ms").isNotNull())
    qs = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    out = tumble(m, "timestamp", size, KEYS, [F.count("*").alias("n"), qs.alias("_q")])
    return out.select(*KEYS, "window_start", "n", F.col("_q")[0].alias("p50_ms"),
                      F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def run_current_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return current_metrics(read_table(spark, tables, "app_metrics"))


def service_incidents(metrics: DataFrame, error_share: float = 0.05, quiet: str = "5 minutes") -> DataFrame:
    """Incidents of each service: minutes with too many errors, joined while they are at most ``quiet`` apart.

    Counts cover all of the service's requests from the first failing minute to the end of the
    last. ``main_error`` is the most frequent first line of the errors' messages, ties by text.
    Requests are counted per minute, endpoint and message first, so the later steps are small.
    """
    line = F.when(_is_error(), F.substring_index("error_message", "\n", 1))
    counts = (metrics.groupBy("service_name", tumble_start("timestamp", "1 minute").alias("minute"), "endpoint",
                              line.alias("line"))
              .agg(F.count("*").alias("n"), F.count_if(_is_error()).alias("n_errors")))
    minutes = counts.groupBy("service_name", "minute").agg(F.sum("n").alias("n"), F.sum("n_errors").alias("n_errors"))
    failing = minutes.where(F.col("n_errors") > error_share * F.col("n")).select("service_name", "minute")
    length = F.expr("interval 1 minute")
    incidents = (assign_sessions(failing, ["service_name"], "minute", quiet, chunk="30 days", out="started_at")
                 .groupBy("service_name", "started_at").agg(F.max("minute").alias("last")))
    covered = incidents.select("service_name", "started_at", (F.col("last") + length).alias("ended_at"),
                               F.explode(F.sequence("started_at", "last", length)).alias("minute"))
    rows = null_safe_join(counts, covered, ["service_name", "minute"])
    keys = ["service_name", "started_at", "ended_at"]
    totals = rows.groupBy(*keys).agg(
        F.count_distinct(F.when(F.col("n_errors") > 0, F.col("endpoint"))).alias("endpoints"),
        F.sum("n").alias("requests"), F.sum("n_errors").alias("errors"))
    main = (rows.where(F.col("line").isNotNull()).groupBy(*keys, "line").agg(F.sum("n_errors").alias("n"))
            .groupBy(*keys).agg(F.min_by("line", F.struct(-F.col("n"), "line")).alias("main_error")))
    return null_safe_join(totals, main, keys, "left")


def run_service_incidents(spark: SparkSession, tables: str) -> DataFrame:
    return service_incidents(read_table(spark, tables, "app_metrics"))


def run_baseline_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return baseline_metrics(read_table(spark, tables, "app_metrics"))


def run_anomaly_detection(spark: SparkSession, tables: str) -> DataFrame:
    m = read_table(spark, tables, "app_metrics")
    return anomaly_detection(current_metrics(m), baseline_metrics(m))


def run_anomaly_alerts(spark: SparkSession, tables: str) -> DataFrame:
    m = read_table(spark, tables, "app_metrics")
    return anomaly_alerts(anomaly_detection(current_metrics(m), baseline_metrics(m)))


def run_approx_latency_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx_latency_percentiles(read_table(spark, tables, "app_metrics"))


CURRENT_METRICS_SQL = """
SELECT service_name, endpoint, to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us("timestamp") // 60000000) * 60 + 60) AS window_end,
       count(*) AS current_request_count, avg(response_time_ms::DOUBLE) AS current_avg_response_time,
       count(*) FILTER (WHERE status_code >= 500) AS current_error_count,
       count(*) FILTER (WHERE status_code >= 500) / count(*) AS current_error_rate
FROM app_metrics GROUP BY ALL
"""

BASELINE_METRICS_SQL = """
WITH x AS (SELECT *, epoch_us("timestamp") // 300000000 - k AS s FROM app_metrics, range(0, 6) r(k))
SELECT service_name, endpoint, to_timestamp(s * 300) AS window_start, to_timestamp(s * 300 + 1800) AS window_end,
       count(*) AS request_count, avg(response_time_ms::DOUBLE) AS avg_response_time,
       stddev_samp(response_time_ms::DOUBLE) AS stddev_response_time,
       quantile_cont(response_time_ms::DOUBLE, 0.95) AS p95_response_time,
       quantile_cont(response_time_ms::DOUBLE, 0.99) AS p99_response_time,
       count(*) FILTER (WHERE status_code >= 500) AS error_count,
       count(*) FILTER (WHERE status_code >= 500) / count(*) AS error_rate
FROM x GROUP BY ALL
"""

ANOMALY_DETECTION_SQL = f"""
WITH c AS ({CURRENT_METRICS_SQL}), b AS ({BASELINE_METRICS_SQL}),
j AS (SELECT c.service_name, c.endpoint, c.window_start, b.window_start AS baseline_window_start,
             c.current_avg_response_time, b.avg_response_time AS baseline_avg,
             b.stddev_response_time AS baseline_stddev, c.current_error_rate, b.error_rate AS baseline_error_rate,
             CASE WHEN b.stddev_response_time <> 0 THEN (c.current_avg_response_time - b.avg_response_time)
                  / b.stddev_response_time END AS response_time_zscore,
             c.current_request_count, b.request_count
      FROM c JOIN b ON c.service_name = b.service_name AND c.endpoint = b.endpoint
       AND b.window_start <= c.window_start AND c.window_start <= b.window_end)
SELECT * EXCLUDE (current_request_count, request_count),
       coalesce(abs(response_time_zscore) > 3, false) AS is_latency_anomaly,
       coalesce(current_error_rate > 2 * baseline_error_rate AND current_error_rate > 0.05, false) AS is_error_rate_anomaly,
       coalesce(current_request_count < 0.3 * request_count, false) AS is_traffic_drop_anomaly
FROM j
"""

ANOMALY_ALERTS_SQL = f"""
WITH d AS ({ANOMALY_DETECTION_SQL}),
t AS (SELECT *, CASE WHEN is_latency_anomaly THEN 'LATENCY_SPIKE' WHEN is_error_rate_anomaly THEN 'ERROR_RATE_SPIKE'
                     WHEN is_traffic_drop_anomaly THEN 'TRAFFIC_DROP' END AS anomaly_type FROM d)
SELECT service_name || '-' || endpoint || '-' || (epoch_us(window_start) // 1000000)::VARCHAR AS alert_id,
       service_name, endpoint, anomaly_type,
       CASE WHEN coalesce(abs(response_time_zscore) > 5, false) OR current_error_rate > 0.2 THEN 'CRITICAL'
            WHEN coalesce(abs(response_time_zscore) > 3, false) OR current_error_rate > 0.1 THEN 'HIGH'
            ELSE 'MEDIUM' END AS severity,
       CASE anomaly_type WHEN 'LATENCY_SPIKE' THEN current_avg_response_time
            WHEN 'ERROR_RATE_SPIKE' THEN current_error_rate * 100 ELSE 0 END AS current_value,
       CASE anomaly_type WHEN 'LATENCY_SPIKE' THEN baseline_avg
            WHEN 'ERROR_RATE_SPIKE' THEN baseline_error_rate * 100 ELSE 0 END AS baseline_value,
       abs(response_time_zscore) AS deviation_score, window_start, baseline_window_start
FROM t WHERE anomaly_type IS NOT NULL
"""

SERVICE_INCIDENTS_SQL = """
WITH m AS (
  SELECT *, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS minute, coalesce(status_code >= 500, false) AS failed
  FROM app_metrics),
f AS (
  SELECT service_name, minute FROM m GROUP BY ALL HAVING count(*) FILTER (failed) * 20 > count(*)),
g AS (
  SELECT *, coalesce(minute - lag(minute) OVER w > INTERVAL 5 MINUTE, true) AS fresh
  FROM f WINDOW w AS (PARTITION BY service_name ORDER BY minute)),
i AS (
  SELECT service_name, min(minute) AS started_at, max(minute) + INTERVAL 1 MINUTE AS ended_at
  FROM (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY service_name ORDER BY minute) AS incident FROM g)
  GROUP BY service_name, incident),
r AS (
  SELECT i.*, endpoint, failed, CASE WHEN failed THEN split_part(error_message, chr(10), 1) END AS line
  FROM i JOIN m ON m.service_name = i.service_name AND "timestamp" >= started_at AND "timestamp" < ended_at),
e AS (
  SELECT service_name, started_at, line,
         row_number() OVER (PARTITION BY service_name, started_at ORDER BY count(*) DESC, line) AS place
  FROM r WHERE line IS NOT NULL GROUP BY service_name, started_at, line)
SELECT r.service_name, r.started_at, r.ended_at, count(DISTINCT endpoint) FILTER (failed) AS endpoints,
       count(*) AS requests, count(*) FILTER (failed) AS errors, any_value(e.line) AS main_error
FROM r LEFT JOIN e ON e.service_name = r.service_name AND e.started_at = r.started_at AND place = 1
GROUP BY ALL
"""
