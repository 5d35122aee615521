"""Inventory: running stock, demand velocity, reorder advice and the stock dashboard.

RESTOCK and RETURN movements add stock, SALE and ADJUSTMENT subtract it;
other types (including unnormalised spellings) count zero. A null warehouse
is kept as a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_seconds
from tidewater.operators.sessions import null_safe_join
from tidewater.operators.windows import hop_mergeable
from tidewater.sources.tables import read_table

# Reporting instant the bundled runners use: the end of the current data period.
AS_OF = "2026-02-01 00:00:00+00:00"
KEYS = ["warehouse_id", "product_id"]
DEMAND_SIZE, DEMAND_SLIDE, DEMAND_DIVISOR = "24 hours", "1 hour", 24


def _ts(as_of):
    return F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else F.lit(as_of)


def current_inventory(moves: DataFrame) -> DataFrame:
    """Stock level, movement count and last movement per warehouse and product."""
    t, q = F.col("transaction_type"), F.col("quantity")
    signed = F.when(t.isin("RESTOCK", "RETURN"), q).when(t.isin("SALE", "ADJUSTMENT"), -q).otherwise(F.lit(0))
    return moves.groupBy(*KEYS).agg(
        F.sum(signed).cast("bigint").alias("current_stock"), F.count("*").alias("transaction_count"),
        F.max("transaction_timestamp").alias("last_update_time"))


def demand_velocity(moves: DataFrame, size: str = DEMAND_SIZE, slide: str = DEMAND_SLIDE,
                    divisor: int = DEMAND_DIVISOR) -> DataFrame:
    """SALE units and count per sliding window; demand is units per hour."""
    sales = moves.where(F.col("transaction_type") == "SALE")
    out = hop_mergeable(sales, "transaction_timestamp", size, slide, KEYS,
                        partial=[F.sum("quantity").alias("_u"), F.count("*").alias("_n")],
                        final=[F.sum("_u").alias("units_sold"), F.sum("_n").alias("sale_count")])
    return out.select(*KEYS, "window_start", "window_end", "units_sold", "sale_count",
                      (F.col("units_sold") / F.lit(divisor)).cast("double").alias("avg_daily_demand"))


def demand_at(moves: DataFrame, as_of, size: str = DEMAND_SIZE, divisor: int = DEMAND_DIVISOR) -> DataFrame:
    """Demand of the window ending at ``as_of`` (the last closed one).

    Only that window's rows are read, so the time filter reaches the scan.
    """
    end = _ts(as_of)
    start = end - F.expr(f"INTERVAL {size}")
    s = moves.where((F.col("transaction_type") == "SALE") & (F.col("transaction_timestamp") >= start)
                    & (F.col("transaction_timestamp") < end))
    return s.groupBy(*KEYS).agg((F.sum("quantity") / F.lit(divisor)).cast("double").alias("avg_daily_demand"))


def _with_demand(stock: DataFrame, moves: DataFrame, as_of) -> DataFrame:
    d = demand_at(moves, as_of)
    j = null_safe_join(stock, d, KEYS, "left")
    return j.withColumn("avg_daily_demand", F.coalesce("avg_daily_demand", F.lit(0.0)))


def _days(stock_col: str) -> F.Column:
    dem = F.col("avg_daily_demand")
    return F.when(dem > 0, F.col(stock_col) / dem).otherwise(F.lit(999.0)).cast("double")


def reorder_recommendations(moves: DataFrame, products: DataFrame, warehouses: DataFrame, as_of=AS_OF) -> DataFrame:
    """Pairs under their minimum stock, with days to stock-out and a reorder quantity."""
    stock = current_inventory(moves)
    p = products.select("product_id", "product_name", "category", "min_stock_level", "reorder_quantity")
    w = warehouses.select("warehouse_id", "warehouse_name", "region")
    j = stock.join(p, "product_id").join(w, "warehouse_id").where(F.col("current_stock") < F.col("min_stock_level"))
    j = _with_demand(j, moves, as_of)
    rec = F.greatest(F.col("reorder_quantity"), (F.lit(7) * F.col("avg_daily_demand")).cast("int"))
    return j.select("warehouse_id", "warehouse_name", "region", "product_id", "product_name", "category",
                    "current_stock", "min_stock_level", "reorder_quantity", "avg_daily_demand",
                    _days("current_stock").alias("days_until_stockout"), rec.alias("recommended_quantity"),
                    "last_update_time")


def reorder_alerts(recs: DataFrame, as_of=AS_OF) -> DataFrame:
    """A prioritised alert per recommendation."""
    d = F.col("days_until_stockout")
    prio = F.when(d < 2, "URGENT").when(d < 5, "HIGH").otherwise("NORMAL")
    alert_id = F.concat_ws("-", "warehouse_id", "product_id", epoch_seconds(_ts(as_of)).cast("string"))
    return recs.select(alert_id.alias("alert_id"), "warehouse_id", "warehouse_name", "product_id", "product_name",
                       "current_stock", "min_stock_level", "recommended_quantity", "days_until_stockout",
                       prio.alias("priority"), F.current_timestamp().alias("created_at"))


def inventory_dashboard(moves: DataFrame, products: DataFrame, as_of=AS_OF) -> DataFrame:
    """Stock, demand, days of supply and stock status per catalogued pair."""
    stock = current_inventory(moves).join(products.select("product_id", "min_stock_level"), "product_id")
    j = _with_demand(stock, moves, as_of)
    s, m = F.col("current_stock"), F.col("min_stock_level")
    status = (F.when(s == 0, "OUT_OF_STOCK").when(s < m, "LOW_STOCK").when(s > 3 * m, "OVERSTOCK")
              .otherwise("NORMAL"))
    return j.select(*KEYS, "current_stock", "avg_daily_demand", _days("current_stock").alias("days_of_supply"),
                    status.alias("stock_status"), F.current_timestamp().alias("last_updated"))


def run_current_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return current_inventory(read_table(spark, tables, "inventory_moves"))


def run_demand_velocity(spark: SparkSession, tables: str) -> DataFrame:
    return demand_velocity(read_table(spark, tables, "inventory_moves"))


def run_reorder_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    return reorder_recommendations(read_table(spark, tables, "inventory_moves"),
                                   read_table(spark, tables, "product_catalog"),
                                   read_table(spark, tables, "warehouses"))


def run_reorder_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return reorder_alerts(run_reorder_recommendations(spark, tables))


def run_inventory_dashboard(spark: SparkSession, tables: str) -> DataFrame:
    return inventory_dashboard(read_table(spark, tables, "inventory_moves"),
                               read_table(spark, tables, "product_catalog"))


CURRENT_INVENTORY_SQL = """
SELECT warehouse_id, product_id,
       sum(CASE WHEN transaction_type IN ('RESTOCK', 'RETURN') THEN quantity
                WHEN transaction_type IN ('SALE', 'ADJUSTMENT') THEN -quantity ELSE 0 END)::BIGINT AS current_stock,
       count(*) AS transaction_count, max(transaction_timestamp) AS last_update_time
FROM inventory_moves GROUP BY ALL
"""

DEMAND_VELOCITY_SQL = """
WITH x AS (SELECT *, epoch_us(transaction_timestamp) // 3600000000 - k AS h
           FROM inventory_moves, range(0, 24) r(k) WHERE transaction_type = 'SALE')
SELECT warehouse_id, product_id, to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 86400) AS window_end,
       sum(quantity) AS units_sold, count(*) AS sale_count, sum(quantity) / 24.0 AS avg_daily_demand
FROM x GROUP BY ALL
"""

_DEMAND_AT_SQL = """
SELECT warehouse_id, product_id, sum(quantity) / 24.0 AS d FROM inventory_moves
WHERE transaction_type = 'SALE' AND transaction_timestamp >= TIMESTAMPTZ '2026-01-31 00:00:00+00'
  AND transaction_timestamp < TIMESTAMPTZ '2026-02-01 00:00:00+00' GROUP BY ALL
"""

REORDER_RECOMMENDATIONS_SQL = f"""
WITH s AS ({CURRENT_INVENTORY_SQL}), d AS ({_DEMAND_AT_SQL}),
j AS (SELECT s.*, p.product_name, p.category, p.min_stock_level, p.reorder_quantity, w.warehouse_name, w.region,
             coalesce(d.d, 0) AS dem
      FROM s JOIN product_catalog p USING (product_id) JOIN warehouses w USING (warehouse_id)
      LEFT JOIN d ON d.warehouse_id IS NOT DISTINCT FROM s.warehouse_id AND d.product_id = s.product_id
      WHERE s.current_stock < p.min_stock_level)
SELECT warehouse_id, warehouse_name, region, product_id, product_name, category, current_stock, min_stock_level,
       reorder_quantity, dem AS avg_daily_demand,
       CASE WHEN dem > 0 THEN current_stock / dem ELSE 999.0 END AS days_until_stockout,
       greatest(reorder_quantity, trunc(7 * dem)::INT) AS recommended_quantity, last_update_time
FROM j
"""

REORDER_ALERTS_SQL = f"""
SELECT warehouse_id || '-' || product_id || '-1769904000' AS alert_id, warehouse_id, warehouse_name, product_id,
       product_name, current_stock, min_stock_level, recommended_quantity, days_until_stockout,
       CASE WHEN days_until_stockout < 2 THEN 'URGENT' WHEN days_until_stockout < 5 THEN 'HIGH' ELSE 'NORMAL' END AS priority
FROM ({REORDER_RECOMMENDATIONS_SQL})
"""

INVENTORY_DASHBOARD_SQL = f"""
WITH s AS ({CURRENT_INVENTORY_SQL}), d AS ({_DEMAND_AT_SQL}),
j AS (SELECT s.*, p.min_stock_level, coalesce(d.d, 0) AS dem FROM s JOIN product_catalog p USING (product_id)
      LEFT JOIN d ON d.warehouse_id IS NOT DISTINCT FROM s.warehouse_id AND d.product_id = s.product_id)
SELECT warehouse_id, product_id, current_stock, dem AS avg_daily_demand,
       CASE WHEN dem > 0 THEN current_stock / dem ELSE 999.0 END AS days_of_supply,
       CASE WHEN current_stock = 0 THEN 'OUT_OF_STOCK' WHEN current_stock < min_stock_level THEN 'LOW_STOCK'
            WHEN current_stock > 3 * min_stock_level THEN 'OVERSTOCK' ELSE 'NORMAL' END AS stock_status
FROM j
"""
