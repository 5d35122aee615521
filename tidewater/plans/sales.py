"""Sales dashboard over payments read as sales.

Each payment is a sale: merchant_id is the store, store_region the region.
Rows count as they arrive (redeliveries included), as a dashboard fed by the
raw stream would show them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ranking import rank_within
from tidewater.operators.windows import hop, hop_mergeable, tumble
from tidewater.sources.tables import read_table


def revenue_by_region(sales: DataFrame, size: str = "1 minute") -> DataFrame:
    """Count, revenue, mean sale and units per region and minute."""
    out = tumble(sales, "transaction_time", size, [F.col("store_region").alias("region")], [
        F.count("*").alias("transaction_count"),
        F.sum("amount").alias("total_revenue"),
        F.avg(F.col("amount").cast("double")).alias("avg_transaction_value"),
        F.sum("quantity").alias("total_units_sold")])
    return out.select("region", "window_start", "window_end", "transaction_count", "total_revenue",
                      "avg_transaction_value", "total_units_sold")


def category_revenue_windows(sales: DataFrame, size: str = "5 minutes", slide: str = "1 minute",
                             pre_aggregate: bool = True) -> DataFrame:
    """Revenue and count per category over sliding windows (not ranked).

    ``pre_aggregate`` sums per slide before fanning out to windows (batch);
    streams use Spark's sliding window directly.
    """
    if not pre_aggregate:
        out = hop(sales, "transaction_time", size, slide, ["product_category"],
                  [F.sum("amount").alias("category_revenue"), F.count("*").alias("sales_count")])
        return out.select("product_category", "window_start", "window_end", "category_revenue", "sales_count")
    out = hop_mergeable(
        sales, "transaction_time", size, slide, ["product_category"],
        partial=[F.sum("amount").alias("_rev"), F.count("*").alias("_n")],
        final=[F.sum("_rev").alias("category_revenue"), F.sum("_n").alias("sales_count")])
    return out.select("product_category", "window_start", "window_end", "category_revenue", "sales_count")


def payment_distribution(sales: DataFrame, size: str = "1 minute") -> DataFrame:
    """Count and amount per payment method and minute."""
    out = tumble(sales, "transaction_time", size, ["payment_method"], [
        F.count("*").alias("transaction_count"), F.sum("amount").alias("total_amount")])
    return out.select("payment_method", "window_start", "transaction_count", "total_amount")


def store_performance(sales: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Per store, region and window: sales, revenue, mean and largest sale,
    and the store's revenue rank among all groups of the window."""
    out = tumble(sales, "transaction_time", size,
                 [F.col("merchant_id").alias("store_id"), F.col("store_region").alias("region")], [
                     F.count("*").alias("sales_count"), F.sum("amount").alias("total_revenue"),
                     F.avg(F.col("amount").cast("double")).alias("avg_sale"), F.max("amount").alias("max_sale")])
    ranked = rank_within(out, ["window_start"], [F.col("total_revenue").desc_nulls_last(),
                                                 F.col("store_id").asc(), F.col("region").asc_nulls_first()],
                         "revenue_rank")
    return ranked.select("store_id", "region", "window_start", "window_end", "sales_count", "total_revenue",
                         "avg_sale", "max_sale", "revenue_rank")


def dashboard_metrics(sales: DataFrame, pre_aggregate: bool = True) -> DataFrame:
    """Region revenue per minute and sliding category revenue as metric rows."""
    region = revenue_by_region(sales).select(
        F.lit("revenue_by_region").alias("metric_name"), F.lit("region").alias("dimension_key"),
        F.col("region").alias("dimension_value"), F.col("total_revenue").alias("metric_value"),
        F.col("transaction_count").alias("metric_count"), "window_start", "window_end")
    category = category_revenue_windows(sales, pre_aggregate=pre_aggregate).select(
        F.lit("top_categories").alias("metric_name"), F.lit("category").alias("dimension_key"),
        F.col("product_category").alias("dimension_value"), F.col("category_revenue").alias("metric_value"),
        F.col("sales_count").alias("metric_count"), "window_start", "window_end")
    return region.unionByName(category).withColumn("updated_at", F.current_timestamp())


def run_revenue_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return revenue_by_region(read_table(spark, tables, "payment_transactions"))


def run_category_revenue_windows(spark: SparkSession, tables: str) -> DataFrame:
    return category_revenue_windows(read_table(spark, tables, "payment_transactions"))


def run_payment_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return payment_distribution(read_table(spark, tables, "payment_transactions"))


def run_store_performance(spark: SparkSession, tables: str) -> DataFrame:
    return store_performance(read_table(spark, tables, "payment_transactions"))


def run_dashboard_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return dashboard_metrics(read_table(spark, tables, "payment_transactions"))


REVENUE_BY_REGION_SQL = """
SELECT store_region AS region,
       to_timestamp((epoch_us(transaction_time) // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us(transaction_time) // 60000000) * 60 + 60) AS window_end,
       count(*) AS transaction_count, sum(amount) AS total_revenue,
       avg(amount::DOUBLE) AS avg_transaction_value, sum(quantity) AS total_units_sold
FROM payment_transactions GROUP BY ALL
"""

CATEGORY_REVENUE_WINDOWS_SQL = """
WITH x AS (SELECT product_category, amount,
                  epoch_us(transaction_time) // 60000000 - k AS m
           FROM payment_transactions, range(0, 5) r(k))
SELECT product_category, to_timestamp(m * 60) AS window_start, to_timestamp(m * 60 + 300) AS window_end,
       sum(amount) AS category_revenue, count(*) AS sales_count
FROM x GROUP BY ALL
"""

PAYMENT_DISTRIBUTION_SQL = """
SELECT payment_method, to_timestamp((epoch_us(transaction_time) // 60000000) * 60) AS window_start,
       count(*) AS transaction_count, sum(amount) AS total_amount
FROM payment_transactions GROUP BY ALL
"""

STORE_PERFORMANCE_SQL = """
WITH g AS (
  SELECT merchant_id AS store_id, store_region AS region,
         to_timestamp((epoch_us(transaction_time) // 300000000) * 300) AS window_start,
         to_timestamp((epoch_us(transaction_time) // 300000000) * 300 + 300) AS window_end,
         count(*) AS sales_count, sum(amount) AS total_revenue, avg(amount::DOUBLE) AS avg_sale,
         max(amount) AS max_sale
  FROM payment_transactions GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY window_start
          ORDER BY total_revenue DESC NULLS LAST, store_id ASC, region ASC NULLS FIRST) AS revenue_rank
FROM g
"""

DASHBOARD_METRICS_SQL = f"""
SELECT 'revenue_by_region' AS metric_name, 'region' AS dimension_key, region AS dimension_value,
       total_revenue AS metric_value, transaction_count AS metric_count, window_start, window_end
FROM ({REVENUE_BY_REGION_SQL})
UNION ALL
SELECT 'top_categories', 'category', product_category, category_revenue, sales_count, window_start, window_end
FROM ({CATEGORY_REVENUE_WINDOWS_SQL})
"""
