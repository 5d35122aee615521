"""User profiles from their changelog topic, and page views by viewer region.

The profile topic is keyed by customer; a record with a null value deletes
the profile. Records whose value is present but not a JSON object are
skipped. Among records of a key, the latest timestamp wins, ties going to
the greater offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changelog import changelog_to_table
from tidewater.operators.chunks import with_neighbour
from tidewater.operators.joins import asof_join
from tidewater.operators.windows import hop_mergeable
from tidewater.sources.tables import read_table
from tidewater.sources.topics import json_records, text_field

PROFILE_TOPIC = "user_profiles"


def profile_versions(records: DataFrame) -> DataFrame:
    """Usable changelog records: (user_id, region, deleted, timestamp, partition, offset)."""
    r = json_records(records, PROFILE_TOPIC).where(F.col("key").isNotNull())
    r = r.where(F.col("value").isNull() | F.col("_object"))
    return r.select(F.col("key").alias("user_id"), text_field(F.col("_j"), "region").alias("region"),
                    F.col("value").isNull().alias("deleted"), "timestamp", "partition", "offset")


def profile_changelog_table(records: DataFrame) -> DataFrame:
    """Current profile per user; deleted profiles have no row."""
    v = profile_versions(records)
    cur = changelog_to_table(v, ["user_id"], [F.col("timestamp"), F.col("offset"), F.col("partition")],
                             F.col("deleted"))
    return cur.select("user_id", "region", F.col("timestamp").alias("updated_at"))


def profile_history(records: DataFrame) -> DataFrame:
    """Every region that each user has had, with the period in which it was valid.

    ``valid_from`` is included and ``valid_to`` excluded; it is null while the region lasts.
    A deletion ends a period, and updates that leave the region as it is don't.
    """
    latest = F.max_by(F.struct("region", "deleted"), F.struct("offset", "partition"))
    v = profile_versions(records).groupBy("user_id", "timestamp").agg(latest.alias("_r")).select(
        "user_id", "timestamp", "_r.region", "_r.deleted")
    v = with_neighbour(v, ["user_id"], "timestamp", F.struct("timestamp", "region", "deleted"), "_before")
    goes_on = (F.col("_before").isNotNull() & ~F.col("_before.deleted") & ~F.col("deleted")
               & F.col("region").eqNullSafe(F.col("_before.region")))
    changes = with_neighbour(v.where(~goes_on), ["user_id"], "timestamp", F.col("timestamp"), "valid_to", later=True)
    return changes.where(~F.col("deleted")).select("user_id", "region", F.col("timestamp").alias("valid_from"), "valid_to")


def profiles_per_region(profiles: DataFrame) -> DataFrame:
    """Current profiles per region as stored (null is a region of its own)."""
    return profiles.groupBy("region").agg(F.count("*").alias("profile_count"))


def page_views_with_region(clicks: DataFrame, records: DataFrame) -> DataFrame:
    """Each page view with the viewer's region in effect at view time (an as-of join)."""
    views = clicks.where(F.col("event_type") == "PAGE_VIEW").select(
        "event_id", "user_id", F.col("page_url").alias("page"), F.col("event_timestamp").alias("event_time"))
    v = profile_versions(records).withColumn("_order", F.col("offset"))
    j = asof_join(views, v, ["user_id"], "event_time", "timestamp", ["region", "deleted"], tiebreak="_order",
                  out="_p")
    region = F.when(~F.col("_p.deleted"), F.col("_p.region"))
    return j.select("event_id", "user_id", "page", region.alias("region"), "event_time")


def views_by_region(views_with_region: DataFrame, size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Page views per viewer region over sliding windows; views without a region are dropped."""
    v = views_with_region.where(F.col("user_id").isNotNull() & F.col("region").isNotNull())
    out = hop_mergeable(v, "event_time", size, slide, ["region"], partial=[F.count("*").alias("_n")],
                        final=[F.sum("_n").alias("view_count")])
    return out.select("region", "window_start", "window_end", "view_count")


def run_profile_changelog_table(spark: SparkSession, tables: str) -> DataFrame:
    return profile_changelog_table(read_table(spark, tables, "topic_records"))


def run_profile_history(spark: SparkSession, tables: str) -> DataFrame:
    return profile_history(read_table(spark, tables, "topic_records"))


def run_profiles_per_region(spark: SparkSession, tables: str) -> DataFrame:
    return profiles_per_region(run_profile_changelog_table(spark, tables))


def run_page_views_with_region(spark: SparkSession, tables: str) -> DataFrame:
    return page_views_with_region(read_table(spark, tables, "web_events"), read_table(spark, tables, "topic_records"))


def run_views_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return views_by_region(run_page_views_with_region(spark, tables))


_VERSIONS_SQL = """
SELECT "key" AS user_id, value ->> '$.region' AS region, value IS NULL AS deleted, "timestamp", partition, "offset"
FROM topic_records WHERE topic = 'user_profiles' AND "key" IS NOT NULL
  AND (value IS NULL OR (json_valid(value) AND json_type(value) = 'OBJECT'))
"""

PROFILE_CHANGELOG_TABLE_SQL = f"""
SELECT user_id, region, "timestamp" AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, "offset" DESC, partition DESC) AS rn
  FROM ({_VERSIONS_SQL})) WHERE rn = 1 AND NOT deleted
"""

PROFILE_HISTORY_SQL = f"""
WITH v AS (
  SELECT * FROM ({_VERSIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY user_id, "timestamp" ORDER BY "offset" DESC, partition DESC) = 1),
p AS (
  SELECT *, lag(deleted) OVER w AS was_deleted, lag(region) OVER w AS old_region
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp")),
c AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS valid_to
  FROM p WHERE deleted OR coalesce(was_deleted, true) OR region IS DISTINCT FROM old_region)
SELECT user_id, region, "timestamp" AS valid_from, valid_to FROM c WHERE NOT deleted
"""

PROFILES_PER_REGION_SQL = f"""
SELECT region, count(*) AS profile_count FROM ({PROFILE_CHANGELOG_TABLE_SQL}) GROUP BY region
"""

PAGE_VIEWS_WITH_REGION_SQL = f"""
WITH v AS (SELECT event_id, user_id, page_url AS page, event_timestamp AS event_time,
                  row_number() OVER () AS rid FROM web_events WHERE event_type = 'PAGE_VIEW'),
p AS ({_VERSIONS_SQL}),
m AS (SELECT v.rid, p.region, p.deleted, row_number() OVER (PARTITION BY v.rid ORDER BY p."timestamp" DESC, p."offset" DESC) AS rn
      FROM v JOIN p ON p.user_id = v.user_id AND p."timestamp" <= v.event_time)
SELECT v.event_id, v.user_id, v.page, CASE WHEN NOT m.deleted THEN m.region END AS region, v.event_time
FROM v LEFT JOIN m ON m.rid = v.rid AND m.rn = 1
"""

VIEWS_BY_REGION_SQL = f"""
WITH x AS (SELECT region, epoch_us(event_time) // 60000000 - k AS m
           FROM ({PAGE_VIEWS_WITH_REGION_SQL}), range(0, 5) r(k) WHERE user_id IS NOT NULL AND region IS NOT NULL)
SELECT region, to_timestamp(m * 60) AS window_start, to_timestamp(m * 60 + 300) AS window_end, count(*) AS view_count
FROM x GROUP BY ALL
"""
