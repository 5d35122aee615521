"""Every streaming job stopped halfway, given late and new rows, and started again, against its batch form."""

import os

import pytest
from pyspark.sql import functions as F
from tidewater.plans import  payment_features
from tidewater.sources.connectors import decode_json
from tidewater.sources.tables import EVENT_TIME, read_table

# A reorder alert is sent once per priority, with the stock of that time.
ALERTED = ["created_at", "alert_id", "current_stock", "recommended_quantity", "days_until_stockout"]


def rows_until(spark, source, name, late_s, first):
    """The earlier or the later part of a table; rows around the middle fall to either, so some come late."""
    df = read_table(spark, source, name)
    seconds = F.unix_micros(EVENT_TIME[name]) / 1e6
    middle = df.select(F.median(seconds)).first()[0]
    early = seconds + F.pmod(F.xxhash64(*df.columns), F.lit(1000)) / 1000 * late_s < F.lit(middle)
    return df.filter(early if first else ~F.coalesce(early, F.lit(False)))


def test_json_rows_are_exactly_one_object(spark):
    # Deliberately damaged values, made up for the test.
    df = spark.createDataFrame([('{"a": 1}',), ('{"a": 2} {"a": 3}',), ('{"a": 4} x',), ("",), (None,)], "value string")
    assert [r.a for r in decode_json(df, "a int").collect()] == [1]
