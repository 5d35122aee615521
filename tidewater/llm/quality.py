"""Text quality learned by two classifiers that teach each other.

One sees a text's shape (its words, characters and repetitions), the other what
is known about the page (source, language, length). Few documents have labels. In each
round both are trained, and each passes the labels it is surest of to the other.
In the end each one's scores are calibrated on labelled documents that neither was trained on,
and both views together score every document.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import map_texts, stored
from tidewater.sources.tables import read_table

# Byte classes: other, lower case, upper case, digit, blank, line break, sentence marks, other ASCII, beyond ASCII.
CLASS = np.array([8 if b >= 128 else 1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else
                  4 if b == 32 else 5 if b == 10 else 6 if b in b".,;:'\"?-" else 7 if b > 32 else 0 for b in range(256)])


def shape(text: bytes | None) -> list[float]:
    """Shares of byte classes, word length, share of distinct words and repeats of the word before."""
    text = text or b""
    n = max(len(text), 1)
    ws = text.split()
    count = max(len(ws), 1)
    classes = np.bincount(CLASS[np.frombuffer(text, np.uint8)], minlength=9) / n
    repeats = sum(a == b for a, b in zip(ws, ws[1:])) / count
    return [*classes.tolist(), min(n / count, 40) / 10, len(set(ws)) / count, repeats, np.log1p(count) / 10]


def about(source: Column, lang: Column, chars: Column, slots: int = 32) -> Column:
    """Page features: hashed source and language as 0 or 1, and length."""
    place = lambda c, seed: F.pmod(F.xxhash64(F.coalesce(c.cast("string"), F.lit("")), F.lit(seed)), F.lit(slots))
    return F.concat(F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda i: (
        (i == place(source, 1)) | (i == place(lang, 2))).cast("double")), F.array(F.log1p(F.greatest(chars, F.lit(0))) / 10))


def co_train(docs: DataFrame, labels: DataFrame, rounds: int = 2, sure: float = 0.98, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "quality", about_cols: tuple = ("source", "lang")) -> DataFrame:
    """Probability that each document is of good quality.

    ``labels`` holds ids with 0 or 1; repeated ids count once, by their largest label. A fifth of
    them, chosen by a hash of the id, is kept out of training for calibration. Unlabelled
    documents join the training of one view where the other is at least ``sure``.

    One row per input row, repeated rows included: the id column, ``text_score``,
    ``page_score`` and ``score``. Null texts count as empty, null page columns as a value of
    their own. If the labels hold only one class, every score is that class.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna() \
        .groupBy("id").agg(F.max("label").alias("label"))
    rows = docs.select(F.col(id_col).alias("id"), about(*(F.col(c) for c in about_cols), F.char_length(text_col)).alias("page"),
                       F.col(text_col).alias("text"))
    views = map_texts(rows, ["id", "page"], "text", lambda texts: {"shape": [shape(t) for t in texts]},
                      {"shape": "array<double>"})
    table = stored(views.join(known, "id", "left").withColumn("aside", F.abs(F.xxhash64("id")) % 5 == 0), "views")
    table = table.withColumn("shape", array_to_vector("shape")).withColumn("page", array_to_vector("page"))
    classes = [r[0] for r in table.filter("label is not null and not aside").select("label").distinct().collect()]
    if len(classes) < 2:
        only = F.lit(classes[0] if classes else 0.5)
        return table.select(F.col("id").alias(id_col), only.alias("text_score"), only.alias("page_score"), only.alias("score"))

    def fit(rows: DataFrame, view: str, label: str):
        return LogisticRegression(featuresCol=view, labelCol=label, regParam=1e-4, maxIter=25).fit(rows)

    def scored(rows: DataFrame, models: dict) -> DataFrame:
        for view, model in models.items():
            model.setPredictionCol("").setProbabilityCol("").setRawPredictionCol(f"raw_{view}")
            rows = model.transform(rows).withColumn(f"raw_{view}", vector_to_array(f"raw_{view}")[1])
        return rows

    own = F.when(~F.col("aside"), F.col("label"))
    models: dict = {}
    limit = float(np.log(sure / (1 - sure)))
    for _ in range(rounds + 1):
        taught, fresh = scored(table, models), {}
        for view, other in (("shape", "page"), ("page", "shape")):
            guess = F.lit(None).cast("double")
            if models:
                raw = F.col(f"raw_{other}")
                guess = F.when(F.col("label").isNull() & (F.abs(raw) >= limit), (raw > 0).cast("double"))
            training = taught.withColumn("target", F.coalesce(own, guess)).filter("target is not null")
            fresh[view] = fit(training.select(view, "target"), view, "target")
        models = fresh

    result = scored(table, models)
    # Calibration: one weight and offset per view, then their evidence is added up.
    held = result.filter("aside and label is not null")
    good, count = held.agg(F.sum("label"), F.count("*")).first()
    prior = float(np.log(((good or 0) + 1) / (count - (good or 0) + 1)))
    logits = {}
    for view in ("shape", "page"):
        logits[view] = F.col(f"raw_{view}")
        if 0 < (good or 0) < count:
            line = fit(held.select(array_to_vector(F.array(f"raw_{view}")).alias("raw"), "label"), "raw", "label")
            logits[view] = logits[view] * float(line.coefficients[0]) + float(line.intercept)
    chance = lambda x: 1 / (1 + F.exp(-x))
    return result.select(F.col("id").alias(id_col), chance(logits["shape"]).alias("text_score"),
                         chance(logits["page"]).alias("page_score"),
                         chance(logits["shape"] + logits["page"] - prior).alias("score"))


def run_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    scores = co_train(read_table(spark, tables, "documents"), spark.read.parquet(f"{tables}/labels.parquet"))
    return scores.withColumn("kept", F.col("score") >= 0.5)
