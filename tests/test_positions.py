"""Distances from registered sites, and excursions beyond them."""

from pyspark.sql import functions as F

from tidewater.plans import positions


def test_excursions_of_small_rows(spark):
    # One degree of latitude is about 111.2 km.
    rows = [("a", "SITE", 0.0, 0.0, 50.0, 0), ("a", "SITE", 9.0, 0.0, None, 1), ("a", "POSITION", 0.1, 0.0, None, 10),
            ("a", "POSITION", 1.0, 0.0, None, 20), ("a", "POSITION", 1.0, 0.0, None, 20),
            ("a", "POSITION", 2.0, 0.0, None, 200_000), ("a", "POSITION", 0.0, 0.0, None, 400_000),
            ("a", "POSITION", 0.0, 3.0, None, 400_001), ("a", "POSITION", None, 3.0, None, 30),
            ("b", "POSITION", 5.0, 5.0, None, 10)]
    reports = spark.createDataFrame(rows, "owner_id string, report_type string, latitude double, longitude double, "
                                          "allowed_radius_km double, at long")
    reports = reports.withColumn("reported_at", F.timestamp_seconds("at")).withColumn("transaction_id", F.lit("t"))
    assert sorted(r.outside for r in positions.measured_reports(reports).collect()) == [False] * 2 + [True] * 4
    out = positions.excursions(reports).select(F.unix_seconds("left_at"), F.unix_seconds("returned_at"), "reports",
                                               F.round("max_distance_km", 1)).collect()
    assert sorted(map(tuple, out)) == [(20, 400_000, 2, 222.4), (400_001, None, 1, 333.6)]
