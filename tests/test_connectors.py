"""Connector glue and the salted two-step custom aggregate."""

import pandas as pd
from pyspark.sql import functions as F

from tidewater.operators.aggregates import custom_agg
from tidewater.sources import connectors


def test_conform_by_position(spark):
    df = spark.createDataFrame([("a", 2.9, "7")], "x string, y double, z string")
    out = connectors.conform(df, "id string, n int, m bigint")
    assert out.columns == ["id", "n", "m"]
    assert out.first().asDict() == {"id": "a", "n": 2, "m": 7}


def test_decode_json_drops_unparsable(spark):
    recs = spark.createDataFrame([("t", 0, 0, "k", '{"a": "x", "b": 3}', None), ("t", 0, 1, "k", '{"a": ', None)],
                                 "topic string, partition int, offset long, key string, value string, timestamp timestamp")
    out = connectors.decode_json(recs, "a string, b int, c string").collect()
    assert [(r.a, r.b, r.c) for r in out] == [("x", 3, None)]


def test_fan_out_and_files(spark, tmp_path):
    df = spark.range(5).withColumn("g", F.col("id") % 2)
    seen = {}
    body = connectors.fan_out({
        "files": lambda b, i: connectors.write_files(b, str(tmp_path / "out"), "parquet", ["g"], "overwrite"),
        "count": lambda b, i: seen.setdefault("n", b.count())})
    body(df, 0)
    assert seen["n"] == 5
    assert connectors.read_files(spark, str(tmp_path / "out")).count() == 5
    connectors.register_views(spark, five=df)
    assert spark.sql("select count(*) c from five").first().c == 5


def test_custom_agg_with_a_hot_key(spark):
    rows = [("hot", float(i)) for i in range(3000)] + [("cold", 1.0), ("cold", 3.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "k string, v double")

    def partial(p: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [p.k.iloc[0]], "s": [p.v.sum()], "n": [len(p)]})

    def merge(p: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [p.k.iloc[0]], "mean": [p.s.sum() / p.n.sum()]})

    out = {r.k: r["mean"] for r in custom_agg(df, ["k"], partial, merge, "k string, s double, n long",
                                               "k string, mean double").collect()}
    assert out == {"hot": 1499.5, "cold": 2.0, None: 5.0}
