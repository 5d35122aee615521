"""Purchases credited to the marketing campaigns that brought the customers.

A visit is an event whose page address names a campaign (``utm_campaign``). A purchase is credited to the customer's
latest visit within 30 days before it; the first one in that time is kept beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_us, micros
from tidewater.operators.chunks import totals_before
from tidewater.operators.ranking import dedupe
from tidewater.session import shared_folder
from tidewater.sources.tables import read_table

CAMPAIGN = "[?&]utm_campaign=([^&#]*)"


def campaign_purchases(clicks: DataFrame, within: str = "30 days") -> DataFrame:
    """One row per purchase with its latest and first campaign and the number of visits in the time before.

    Every customer's visits are numbered in order. Counting those up to a purchase and up to the start of its period then
    tells the numbers of its first and latest visit, which are looked up: no task has to hold a customer's visits.
    """
    e = dedupe(clicks, ["event_id"]).select("event_id", "user_id", "event_type", "event_timestamp", epoch_us("event_timestamp").alias("_at"),
                                            F.regexp_extract("page_url", CAMPAIGN, 1).alias("campaign"))
    visits = e.where((F.col("campaign") != "") & F.col("user_id").isNotNull()).select("user_id", "event_id", "_at", "event_timestamp", "campaign")
    each = visits.select("user_id", "_at", F.lit(1).cast("long").alias("_n"))
    at_once = F.row_number().over(Window.partitionBy("user_id", "_at").orderBy("event_id"))
    numbered = totals_before(visits, each, ["user_id"], "_at", ["_n"]).withColumn("_no", F.col("_n") + at_once)

    p = e.where(F.col("event_type") == "PURCHASE").select("event_id", "user_id", F.col("event_timestamp").alias("purchased_at"))
    for bound, shift in (("_before", -micros(within)), ("_latest", 1)):
        p = totals_before(p.withColumn("_at", epoch_us("purchased_at") + shift), each, ["user_id"], "_at", ["_n"]) \
            .withColumnRenamed("_n", bound).drop("_at")
    p = p.withColumn("visits", F.col("_latest") - F.col("_before")).withColumn("_first", F.col("_before") + 1)
    for which, columns in (("_latest", {"campaign": "campaign", "event_timestamp": "visited_at"}), ("_first", {"campaign": "first_campaign"})):
        found = numbered.select("user_id", F.col("_no").alias(which), *[F.col(c).alias(name) for c, name in columns.items()])
        # Without visits in the period, the numbers are those of visits outside it.
        p = p.withColumn(which, F.when(F.col("visits") > 0, F.col(which))).join(found, ["user_id", which], "left")
    return p.select("event_id", "user_id", "purchased_at", "campaign", "visited_at", "first_campaign", "visits")


def campaign_results(purchases: DataFrame) -> DataFrame:
    """Per campaign: purchases credited to it, their customers, and the purchases that it was the first to lead to."""
    credits = purchases.select("user_id", F.explode(F.array(
        F.struct("campaign", F.lit(True).alias("latest")),
        F.struct(F.col("first_campaign").alias("campaign"), F.lit(False).alias("latest")))).alias("c")).where("c.campaign is not null")
    return credits.groupBy("c.campaign").agg(
        F.count_if("c.latest").alias("purchases"), F.count_distinct(F.when(F.col("c.latest"), F.col("user_id"))).alias("customers"),
        F.count_if(~F.col("c.latest")).alias("first_touches"))


def write_campaign_tables(clicks: DataFrame, folder: str) -> None:
    """Writes ``purchases``, ordered by campaign so that readers of one skip the others' rows, and ``results``."""
    campaign_purchases(clicks).sortWithinPartitions("campaign").write.mode("overwrite").parquet(f"{folder}/purchases")
    campaign_results(clicks.sparkSession.read.parquet(f"{folder}/purchases")).write.mode("overwrite").parquet(f"{folder}/results")


def run_campaign_purchases(spark: SparkSession, tables: str) -> DataFrame:
    folder = shared_folder(spark, "campaigns")
    write_campaign_tables(read_table(spark, tables, "web_events"), folder)
    return spark.read.parquet(f"{folder}/purchases")


# ---- reference SQL (DuckDB), used by the tests ----------------------------

CAMPAIGN_PURCHASES_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, event_type, event_timestamp AS t,
                  regexp_extract(page_url, '[?&]utm_campaign=([^&#]*)', 1) AS campaign FROM web_events)
SELECT p.event_id, p.user_id, p.t AS purchased_at,
       arg_max(v.campaign, (v.t, v.event_id)) AS campaign, max(v.t) AS visited_at,
       arg_min(v.campaign, (v.t, v.event_id)) AS first_campaign, count(v.event_id) AS visits
FROM e p LEFT JOIN e v ON v.user_id = p.user_id AND v.campaign <> '' AND v.t <= p.t AND v.t >= p.t - INTERVAL 30 DAY
WHERE p.event_type = 'PURCHASE' GROUP BY ALL
"""
