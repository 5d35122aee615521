"""Order lifecycle: enrichment, data quality, warehouse upserts and order apps.

Each order has a CREATED row and may then be PAID, SHIPPED or CANCELLED;
every row repeats the order's attributes. Customer and product attributes
come from the account and catalog tables by exact, case-sensitive id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_us, micros, whole_units_between
from tidewater.operators.joins import interval_join
from tidewater.operators.ranking import keep_last
from tidewater.operators.sessions import assign_sessions
from tidewater.sources.tables import read_table

FULFILMENT_AS_OF = "2026-02-01 00:00:00 UTC"
ORDER_STEPS = {"created_at": "CREATED", "paid_at": "PAID", "shipped_at": "SHIPPED", "cancelled_at": "CANCELLED"}

ENRICHED_COLUMNS = ["order_id", "order_timestamp", "customer_id", "customer_name", "email", "segment",
                    "country", "product_id", "product_name", "category", "brand", "quantity", "unit_price",
                    "total_amount", "profit", "order_status"]
FLAGS = ["invalid_quantity", "invalid_price", "unknown_customer", "unknown_product"]


def enriched_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows with customer and product attributes, amount, profit and quality flags.

    The dimension tables are joined without a forced broadcast: adaptive
    execution broadcasts them when their measured size is under the
    threshold and keeps a shuffle join beyond it.
    """
    c = customers.select("customer_id", "customer_name", "email", "segment", "country",
                         F.lit(True).alias("_cust"))
    p = products.select("product_id", "product_name", "category", "brand", "cost", F.lit(True).alias("_prod"))
    e = orders.join(c, "customer_id", "left").join(p, "product_id", "left")
    total = F.col("quantity") * F.col("unit_price")
    e = e.withColumn("total_amount", total) \
         .withColumn("profit", total - F.col("quantity") * F.col("cost")) \
         .withColumn("invalid_quantity", F.coalesce(F.col("quantity") <= 0, F.lit(False))) \
         .withColumn("invalid_price", F.coalesce(F.col("unit_price") <= 0, F.lit(False))) \
         .withColumn("unknown_customer", F.col("_cust").isNull()) \
         .withColumn("unknown_product", F.col("_prod").isNull())
    return e.select(*ENRICHED_COLUMNS, *FLAGS)


def clean_orders(enriched: DataFrame) -> DataFrame:
    any_flag = F.col(FLAGS[0]) | F.col(FLAGS[1]) | F.col(FLAGS[2]) | F.col(FLAGS[3])
    return enriched.where(~any_flag).select(*ENRICHED_COLUMNS)


def data_quality_issues(enriched: DataFrame) -> DataFrame:
    """One issue per flagged row: the first failed check and the offending value."""
    issue = (F.when(F.col("invalid_quantity"), "INVALID_QUANTITY")
             .when(F.col("invalid_price"), "INVALID_PRICE")
             .when(F.col("unknown_customer"), "UNKNOWN_CUSTOMER")
             .when(F.col("unknown_product"), "UNKNOWN_PRODUCT"))
    desc = (F.when(F.col("issue_type") == "INVALID_QUANTITY", F.concat(F.lit("Quantity: "), F.col("quantity").cast("string")))
            .when(F.col("issue_type") == "INVALID_PRICE", F.concat(F.lit("Price: "), F.col("unit_price").cast("string")))
            .when(F.col("issue_type") == "UNKNOWN_CUSTOMER", F.concat(F.lit("Customer ID: "), F.col("customer_id")))
            .otherwise(F.concat(F.lit("Product ID: "), F.col("product_id"))))
    out = enriched.withColumn("issue_type", issue).where(F.col("issue_type").isNotNull())
    issue_id = F.concat_ws("-", F.col("order_id"), F.unix_micros("order_timestamp").cast("string"),
                           F.col("order_status"), F.col("issue_type"))
    return out.select(issue_id.alias("issue_id"), "order_id", "issue_type", desc.alias("issue_description"),
                      F.current_timestamp().alias("detected_at"))


def warehouse_orders(enriched: DataFrame) -> DataFrame:
    """Final warehouse table: per order, its clean row with the latest time (then greatest status)."""
    return keep_last(clean_orders(enriched), ["order_id"], [F.col("order_timestamp"), F.col("order_status")])


def enrich_orders_global(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with their customer and product (inner joins; unmatched rows dropped)."""
    c = customers.select("customer_id", "customer_name", "segment", "country")
    p = products.select("product_id", "product_name", "category", "cost")
    return orders.join(c, "customer_id").join(p, "product_id").select(
        "order_id", "customer_id", "product_id", "quantity", "unit_price", "order_status", "order_timestamp",
        "customer_name", "segment", "country", "product_name", "category", "cost")


def orders_materialized(orders: DataFrame) -> DataFrame:
    """Current state of each order, keyed by order_id."""
    last = keep_last(orders.select("order_id", "customer_id", "order_status", "order_timestamp"),
                     ["order_id"], [F.col("order_timestamp"), F.col("order_status")])
    return last.select("order_id", "customer_id", F.col("order_status").alias("state"),
                       F.col("order_timestamp").alias("updated_at"))


def lookup_orders(snapshot: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of a materialized order table for a set of ids (a semi join)."""
    return snapshot.join(ids.select("order_id").distinct(), "order_id", "left_semi")


def order_validations(orders: DataFrame, gap: str = "1 hour", limit: int = 2000) -> DataFrame:
    """Per customer shopping session of CREATED orders: FAIL when the session's value reaches the limit."""
    created = orders.where((F.col("order_status") == "CREATED") & F.col("customer_id").isNotNull())
    s = assign_sessions(created, ["customer_id"], "order_timestamp", gap)
    out = s.groupBy("customer_id", "session_start").agg(
        F.max("order_timestamp").alias("_last"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total_value"),
        F.max_by("order_id", F.struct("order_timestamp", "order_id")).alias("order_id"))
    return out.select(
        "customer_id", "session_start",
        (F.col("_last") + F.expr(f"make_dt_interval(0, 0, 0, {micros(gap) / 1e6})")).alias("session_end"),
        "order_id", "total_value", F.lit("FRAUD_CHECK").alias("validation_type"),
        F.when(F.col("total_value") >= limit, "FAIL").otherwise("PASS").alias("validation_result"))


def payment_interval_join(orders: DataFrame, within: str = "5 minutes") -> DataFrame:
    """Created orders paired with payment rows of the same order within +-within."""
    o = orders.where(F.col("order_status") == "CREATED").select(
        "order_id", (F.col("quantity") * F.col("unit_price")).alias("amount"),
        F.col("order_timestamp").alias("created_at"))
    p = orders.where(F.col("order_status") == "PAID").select("order_id", F.col("order_timestamp").alias("paid_at"))
    j = interval_join(o, p, ["order_id"], "created_at", "paid_at", f"-{within}", within)
    return j.select("order_id", "amount", "created_at", "paid_at")


def shipment_interval_join(orders: DataFrame, within: str = "1 hour") -> DataFrame:
    """Created orders paired with shipment rows of the same order within +-within."""
    o = orders.where(F.col("order_status") == "CREATED").select(
        "order_id", "customer_id", F.col("order_timestamp").alias("created_at"))
    s = orders.where(F.col("order_status") == "SHIPPED").select(
        "order_id", F.col("order_timestamp").alias("shipped_at"))
    j = interval_join(o, s, ["order_id"], "created_at", "shipped_at", f"-{within}", within)
    return j.select("order_id", "customer_id", "created_at", "shipped_at")


ROUTES = [("created", "CREATED"), ("paid", "PAID"), ("shipped", "SHIPPED"), ("cancelled", "CANCELLED")]


def order_steps(orders: DataFrame) -> DataFrame:
    """One row per order with the earliest time of each step."""
    return orders.groupBy("order_id").agg(*[
        F.min(F.when(F.upper("order_status") == status, F.col("order_timestamp"))).alias(name)
        for name, status in ORDER_STEPS.items()])


def fulfilment_status(steps: DataFrame, as_of: str, pay_within: str = "5 minutes", ship_within: str = "1 hour") -> DataFrame:
    """Whether payment or shipment of each order is late at ``as_of``, a time with its zone.

    A cancelled order no longer waits, and an order whose creation is unknown is never late.
    """
    def late(done: str, within: str):
        end = F.least(F.col(done), F.col("cancelled_at"), F.lit(as_of).cast("timestamp"))
        return F.coalesce(epoch_us(end) - epoch_us("created_at") > micros(within), F.lit(False))

    return steps.select("order_id", *ORDER_STEPS, whole_units_between("created_at", "paid_at", "second").alias("seconds_to_pay"),
                        whole_units_between("created_at", "shipped_at", "second").alias("seconds_to_ship"),
                        late("paid_at", pay_within).alias("payment_late"),
                        late("shipped_at", ship_within).alias("shipment_late"))


def order_fulfilment(orders: DataFrame, as_of: str) -> DataFrame:
    """One row per order with the time of each step and what is late."""
    return fulfilment_status(order_steps(orders), as_of)


def route_order_events(orders: DataFrame, routes=ROUTES) -> DataFrame:
    """Label each row with the first branch whose status it has; unmatched rows go nowhere."""
    branch = None
    for name, status in routes:
        cond = F.col("order_status") == status
        branch = F.when(cond, name) if branch is None else branch.when(cond, name)
    return orders.withColumn("branch", branch).where(F.col("branch").isNotNull()).select(
        "branch", "order_id", "customer_id", "product_id", "quantity", "unit_price", "order_status",
        "order_timestamp")


def _read3(spark, tables):
    return (read_table(spark, tables, "order_events"), read_table(spark, tables, "customer_accounts"),
            read_table(spark, tables, "product_catalog"))


def run_enriched_orders(spark: SparkSession, tables: str) -> DataFrame:
    return enriched_orders(*_read3(spark, tables))


def run_data_quality_issues(spark: SparkSession, tables: str) -> DataFrame:
    return data_quality_issues(enriched_orders(*_read3(spark, tables)))


def run_warehouse_orders(spark: SparkSession, tables: str) -> DataFrame:
    return warehouse_orders(enriched_orders(*_read3(spark, tables)))


def run_enrich_orders_global(spark: SparkSession, tables: str) -> DataFrame:
    return enrich_orders_global(*_read3(spark, tables))


def run_orders_materialized(spark: SparkSession, tables: str) -> DataFrame:
    return orders_materialized(read_table(spark, tables, "order_events"))


def run_order_validations(spark: SparkSession, tables: str) -> DataFrame:
    return order_validations(read_table(spark, tables, "order_events"))


def run_payment_interval_join(spark: SparkSession, tables: str) -> DataFrame:
    return payment_interval_join(read_table(spark, tables, "order_events"))


def run_shipment_interval_join(spark: SparkSession, tables: str) -> DataFrame:
    return shipment_interval_join(read_table(spark, tables, "order_events"))


def run_order_fulfilment(spark: SparkSession, tables: str) -> DataFrame:
    """Fulfilment of all orders as it stood at the end of January 2026."""
    return order_fulfilment(read_table(spark, tables, "order_events"), FULFILMENT_AS_OF)


def run_route_order_events(spark: SparkSession, tables: str) -> DataFrame:
    return route_order_events(read_table(spark, tables, "order_events"))


ENRICHED_ORDERS_SQL = """
SELECT o.order_id, o.order_timestamp, o.customer_id, c.customer_name, c.email, c.segment, c.country,
       o.product_id, p.product_name, p.category, p.brand, o.quantity, o.unit_price,
       o.quantity * o.unit_price AS total_amount,
       o.quantity * o.unit_price - o.quantity * p.cost AS profit, o.order_status,
       coalesce(o.quantity <= 0, false) AS invalid_quantity, coalesce(o.unit_price <= 0, false) AS invalid_price,
       c.customer_id IS NULL AS unknown_customer, p.product_id IS NULL AS unknown_product
FROM order_events o LEFT JOIN customer_accounts c ON o.customer_id = c.customer_id
LEFT JOIN product_catalog p ON o.product_id = p.product_id
"""

DATA_QUALITY_ISSUES_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL}),
f AS (SELECT *, CASE WHEN invalid_quantity THEN 'INVALID_QUANTITY' WHEN invalid_price THEN 'INVALID_PRICE'
                     WHEN unknown_customer THEN 'UNKNOWN_CUSTOMER' WHEN unknown_product THEN 'UNKNOWN_PRODUCT' END AS issue_type
      FROM e)
SELECT order_id, issue_type,
       CASE issue_type WHEN 'INVALID_QUANTITY' THEN 'Quantity: ' || quantity::VARCHAR
                       WHEN 'INVALID_PRICE' THEN 'Price: ' || unit_price::VARCHAR
                       WHEN 'UNKNOWN_CUSTOMER' THEN 'Customer ID: ' || customer_id
                       ELSE 'Product ID: ' || product_id END AS issue_description
FROM f WHERE issue_type IS NOT NULL
"""

WAREHOUSE_ORDERS_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL})
SELECT DISTINCT * EXCLUDE (invalid_quantity, invalid_price, unknown_customer, unknown_product, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp DESC, order_status DESC) AS rn
  FROM e WHERE NOT (invalid_quantity OR invalid_price OR unknown_customer OR unknown_product)) WHERE rn = 1
"""

ENRICH_ORDERS_GLOBAL_SQL = """
SELECT o.*, c.customer_name, c.segment, c.country, p.product_name, p.category, p.cost
FROM order_events o JOIN customer_accounts c ON o.customer_id = c.customer_id
JOIN product_catalog p ON o.product_id = p.product_id
"""

ORDERS_MATERIALIZED_SQL = """
SELECT order_id, customer_id, order_status AS state, order_timestamp AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_timestamp DESC, order_status DESC) AS rn
  FROM order_events) WHERE rn = 1
"""

ORDER_VALIDATIONS_SQL = """
WITH c AS (SELECT * FROM order_events WHERE order_status = 'CREATED' AND customer_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(order_timestamp) OVER w IS NULL
                      OR epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER w) > 3600000000 THEN 1 ELSE 0 END AS nw
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY customer_id ORDER BY order_timestamp
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, min(order_timestamp) AS session_start, max(order_timestamp) + INTERVAL 1 HOUR AS session_end,
       arg_max_null(order_id, (epoch_us(order_timestamp), order_id)) AS order_id,
       sum(quantity * unit_price) AS total_value, 'FRAUD_CHECK' AS validation_type,
       CASE WHEN sum(quantity * unit_price) >= 2000 THEN 'FAIL' ELSE 'PASS' END AS validation_result
FROM s GROUP BY customer_id, sid
"""

PAYMENT_INTERVAL_JOIN_SQL = """
SELECT o.order_id, o.quantity * o.unit_price AS amount, o.order_timestamp AS created_at, p.order_timestamp AS paid_at
FROM order_events o JOIN order_events p ON o.order_id = p.order_id
WHERE o.order_status = 'CREATED' AND p.order_status = 'PAID'
  AND abs(epoch_us(o.order_timestamp) - epoch_us(p.order_timestamp)) <= 300000000
"""

SHIPMENT_INTERVAL_JOIN_SQL = """
SELECT o.order_id, o.customer_id, o.order_timestamp AS created_at, s.order_timestamp AS shipped_at
FROM order_events o JOIN order_events s ON o.order_id = s.order_id
WHERE o.order_status = 'CREATED' AND s.order_status = 'SHIPPED'
  AND abs(epoch_us(o.order_timestamp) - epoch_us(s.order_timestamp)) <= 3600000000
"""

ROUTE_ORDER_EVENTS_SQL = """
SELECT CASE order_status WHEN 'CREATED' THEN 'created' WHEN 'PAID' THEN 'paid'
            WHEN 'SHIPPED' THEN 'shipped' WHEN 'CANCELLED' THEN 'cancelled' END AS branch, *
FROM order_events WHERE order_status IN ('CREATED', 'PAID', 'SHIPPED', 'CANCELLED')
"""

ORDER_FULFILMENT_SQL = """
WITH o AS (
  SELECT order_id,
         min(order_timestamp) FILTER (upper(order_status) = 'CREATED') AS created_at,
         min(order_timestamp) FILTER (upper(order_status) = 'PAID') AS paid_at,
         min(order_timestamp) FILTER (upper(order_status) = 'SHIPPED') AS shipped_at,
         min(order_timestamp) FILTER (upper(order_status) = 'CANCELLED') AS cancelled_at
  FROM order_events GROUP BY order_id)
SELECT *, CAST(floor((epoch_us(paid_at) - epoch_us(created_at)) / 1e6) AS BIGINT) AS seconds_to_pay,
       CAST(floor((epoch_us(shipped_at) - epoch_us(created_at)) / 1e6) AS BIGINT) AS seconds_to_ship,
       coalesce(least(paid_at, cancelled_at, TIMESTAMPTZ '2026-02-01 00:00:00+00') > created_at + INTERVAL 5 MINUTE,
                false) AS payment_late,
       coalesce(least(shipped_at, cancelled_at, TIMESTAMPTZ '2026-02-01 00:00:00+00') > created_at + INTERVAL 1 HOUR,
                false) AS shipment_late
FROM o
"""
