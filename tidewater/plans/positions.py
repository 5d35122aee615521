"""Positions of customers' payments and of devices against their registered sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.chunks import with_neighbour
from tidewater.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance between two points given in degrees, on a sphere."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = (F.pow(F.sin((b - a) / 2), 2)
         + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def registered_sites(reports: DataFrame) -> DataFrame:
    """The latest complete registration of each owner."""
    site = F.max(F.struct("reported_at", "allowed_radius_km", "latitude", "longitude"))
    complete = reports.where("report_type = 'SITE' and latitude is not null and longitude is not null "
                             "and allowed_radius_km is not null")
    return complete.groupBy("owner_id").agg(site.alias("_s")).select(
        "owner_id", F.col("_s.allowed_radius_km").alias("radius_km"), F.col("_s.latitude").alias("site_latitude"),
        F.col("_s.longitude").alias("site_longitude"))


def measured_reports(reports: DataFrame) -> DataFrame:
    """Position reports with their distance ``km`` from the owner's site and whether it is too far.

    Reports without a position and those of owners without a site are left out.
    """
    distance = great_circle_km("latitude", "longitude", "site_latitude", "site_longitude")
    return (reports.where("report_type = 'POSITION' and latitude is not null and longitude is not null")
            .join(registered_sites(reports), "owner_id").withColumn("km", distance)
            .select("owner_id", "transaction_id", "reported_at", "radius_km", "km",
                    (F.col("km") > F.col("radius_km")).alias("outside")))


def excursions(reports: DataFrame) -> DataFrame:
    """Unbroken series of reports from beyond the allowed radius of the owner's site.

    ``returned_at`` is the owner's next report from inside it, null when there is none. Owners
    without a site are left out. Reports of one owner with the same time count as one: the farthest.
    """
    r = measured_reports(reports).groupBy("owner_id", "reported_at", "radius_km").agg(F.max("km").alias("km"))
    # Reports of one excursion lie between the same two reports from inside.
    inside = F.when(F.col("km") <= F.col("radius_km"), F.col("reported_at"))
    r = with_neighbour(r, ["owner_id"], "reported_at", inside, "_inside_before")
    r = with_neighbour(r, ["owner_id"], "reported_at", inside, "returned_at", later=True)
    return (r.where(F.col("km") > F.col("radius_km")).groupBy("owner_id", "_inside_before", "returned_at")
            .agg(F.min("reported_at").alias("left_at"), F.count("*").alias("reports"),
                 F.max("km").alias("max_distance_km"))
            .select("owner_id", "left_at", "returned_at", "reports", "max_distance_km"))


def run_measured_reports(spark: SparkSession, tables: str) -> DataFrame:
    return measured_reports(read_table(spark, tables, "position_reports"))


def run_excursions(spark: SparkSession, tables: str) -> DataFrame:
    return excursions(read_table(spark, tables, "position_reports"))


EXCURSIONS_SQL = """
WITH s AS (
  SELECT * FROM position_reports
  WHERE report_type = 'SITE' AND latitude IS NOT NULL AND longitude IS NOT NULL AND allowed_radius_km IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY reported_at DESC, allowed_radius_km DESC, latitude DESC,
                             longitude DESC) = 1),
d AS (
  SELECT p.owner_id, p.reported_at, s.allowed_radius_km AS radius, max(2 * 6371 * asin(sqrt(
           sin(radians(p.latitude - s.latitude) / 2) ** 2 + cos(radians(p.latitude)) * cos(radians(s.latitude))
           * sin(radians(p.longitude - s.longitude) / 2) ** 2))) AS km
  FROM position_reports p JOIN s ON p.owner_id = s.owner_id
  WHERE p.report_type = 'POSITION' AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL GROUP BY ALL),
n AS (
  SELECT *, count(*) FILTER (km <= radius) OVER (PARTITION BY owner_id ORDER BY reported_at) AS series,
         min(reported_at) FILTER (km <= radius) OVER (
           PARTITION BY owner_id ORDER BY reported_at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS returned_at
  FROM d)
SELECT owner_id, min(reported_at) AS left_at, returned_at, count(*) AS reports, max(km) AS max_distance_km
FROM n WHERE km > radius GROUP BY owner_id, series, returned_at
"""
