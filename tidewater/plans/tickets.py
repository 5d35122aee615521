"""Support tickets from their message topic: decoding, daily summaries, late records.

Ticket records carry JSON text; invalid records are quarantined rather than
failing the job. Re-sent tickets are new records and appear once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.late import late_rows
from tidewater.operators.windows import tumble
from tidewater.sources.tables import read_table
from tidewater.sources.topics import iso_timestamp, json_records, quarantine, string_field

TICKET_TOPIC = "support_tickets"
TICKET_FIELDS = ["ticket_id", "customer_id", "category", "priority", "status"]


def decode_support_tickets(records: DataFrame) -> DataFrame:
    """Typed ticket rows from records whose value is a JSON object."""
    r = json_records(records, TICKET_TOPIC).where("_object")
    j = F.col("_j")
    return r.select("partition", "offset", *[string_field(j, f).alias(f) for f in TICKET_FIELDS],
                    iso_timestamp(string_field(j, "created_timestamp")).alias("created_timestamp"),
                    F.col("timestamp").alias("record_time"))


def ticket_quarantine(records: DataFrame) -> DataFrame:
    """Ticket records that are null or not JSON objects, with their raw value."""
    return quarantine(records, TICKET_TOPIC)


def customer_support_summary(tickets: DataFrame, size: str = "1 day") -> DataFrame:
    """Per customer and UTC day of creation: tickets, HIGH-priority and OPEN tickets, last ticket time."""
    t = tickets.where(F.col("customer_id").isNotNull() & F.col("created_timestamp").isNotNull())
    out = tumble(t, "created_timestamp", size, ["customer_id"], [
        F.count("*").alias("total_tickets"),
        F.count_if(F.col("priority") == "HIGH").alias("high_priority_tickets"),
        F.count_if(F.col("status") == "OPEN").alias("open_tickets"),
        F.max("created_timestamp").alias("last_ticket_date")])
    return out.select("customer_id", "window_start", "total_tickets", "high_priority_tickets", "open_tickets",
                      "last_ticket_date")


def late_record_audit(tickets: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Ticket records that arrive behind their topic partition's event-time watermark.

    Arrival order is record time, then offset; the watermark before a record
    is the greatest creation time of the partition's earlier records minus
    ``delay``.
    """
    t = tickets.where(F.col("created_timestamp").isNotNull()).select(
        "partition", "offset", "ticket_id", "created_timestamp", "record_time")
    late = late_rows(t, ["partition"], ["record_time", "offset"], "created_timestamp", delay, chunk_by="record_time")
    return late.select("partition", "offset", "ticket_id", "created_timestamp", "watermark", "lateness_ms")


def run_decode_support_tickets(spark: SparkSession, tables: str) -> DataFrame:
    return decode_support_tickets(read_table(spark, tables, "topic_records"))


def run_customer_support_summary(spark: SparkSession, tables: str) -> DataFrame:
    return customer_support_summary(run_decode_support_tickets(spark, tables))


def run_late_record_audit(spark: SparkSession, tables: str) -> DataFrame:
    return late_record_audit(run_decode_support_tickets(spark, tables))


DECODE_SUPPORT_TICKETS_SQL = """
WITH r AS (SELECT * FROM topic_records WHERE topic = 'support_tickets' AND json_valid(value)
           AND json_type(value) = 'OBJECT')
SELECT partition, "offset",
       CASE WHEN json_type(value, '$.ticket_id') = 'VARCHAR' THEN value ->> '$.ticket_id' END AS ticket_id,
       CASE WHEN json_type(value, '$.customer_id') = 'VARCHAR' THEN value ->> '$.customer_id' END AS customer_id,
       CASE WHEN json_type(value, '$.category') = 'VARCHAR' THEN value ->> '$.category' END AS category,
       CASE WHEN json_type(value, '$.priority') = 'VARCHAR' THEN value ->> '$.priority' END AS priority,
       CASE WHEN json_type(value, '$.status') = 'VARCHAR' THEN value ->> '$.status' END AS status,
       CASE WHEN json_type(value, '$.created_timestamp') = 'VARCHAR'
            THEN try_cast(value ->> '$.created_timestamp' AS TIMESTAMPTZ) END AS created_timestamp,
       "timestamp" AS record_time
FROM r
"""

CUSTOMER_SUPPORT_SUMMARY_SQL = f"""
SELECT customer_id, to_timestamp((epoch_us(created_timestamp) // 86400000000) * 86400) AS window_start,
       count(*) AS total_tickets, count(*) FILTER (WHERE priority = 'HIGH') AS high_priority_tickets,
       count(*) FILTER (WHERE status = 'OPEN') AS open_tickets, max(created_timestamp) AS last_ticket_date
FROM ({DECODE_SUPPORT_TICKETS_SQL}) WHERE customer_id IS NOT NULL AND created_timestamp IS NOT NULL GROUP BY ALL
"""

LATE_RECORD_AUDIT_SQL = f"""
WITH t AS (SELECT * FROM ({DECODE_SUPPORT_TICKETS_SQL}) WHERE created_timestamp IS NOT NULL),
w AS (SELECT *, max(epoch_us(created_timestamp)) OVER (PARTITION BY partition ORDER BY record_time, "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm FROM t)
SELECT partition, "offset", ticket_id, created_timestamp, make_timestamp(wm) AS watermark,
       (wm - epoch_us(created_timestamp)) // 1000 AS lateness_ms
FROM w WHERE epoch_us(created_timestamp) < wm
"""
