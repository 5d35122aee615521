"""Toxic text scored by a sparse logistic model over hashed word n-grams and skip-grams.

The model is trained with follow-the-regularised-leader (proximal) updates: each
weight has its own learning rate, and an L1 penalty leaves most at exactly zero, so what is
sent to the executors is a short list. The updates depend on each other, so one
task makes them over a bounded number of labelled documents.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import map_texts, words
from tidewater.sources.tables import read_table

BIAS = 0  # hash value kept for the constant feature


def features(text: bytes | None) -> np.ndarray:
    """Distinct 32-bit hashes of a text's words, word pairs and pairs around one word."""
    h = np.array(list(map(crc32, words(text))), dtype=np.uint64)
    pairs = [(h[:-1] * np.uint64(0x9E3779B1) + h[1:] * np.uint64(0x85EBCA77)) >> np.uint64(7),
             (h[:-2] * np.uint64(0xC2B2AE3D) + h[2:] * np.uint64(0x27D4EB2F)) >> np.uint64(7)]
    return np.unique(np.concatenate([np.array([BIAS], np.uint32), h.astype(np.uint32),
                                     *(p.astype(np.uint32) for p in pairs)]))


def fit(texts: list[np.ndarray], labels: np.ndarray, epochs: int, alpha: float, beta: float, l1: float,
                l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero weights by feature hash, after ``epochs`` passes over the documents in random order.

    Hashes that occur in one document alone can't tell classes apart and get no weight.
    """
    found, counts = np.unique(np.concatenate(texts), return_counts=True)
    found = found[(counts > 1) | (found == BIAS)]
    rows = []
    for t in texts:
        at = np.searchsorted(found, t)
        at[at == len(found)] = 0
        rows.append(at[found[at] == t])
    z, n = np.zeros(len(found)), np.zeros(len(found))
    order = np.random.default_rng(0)

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(z[at], n[at])
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            root = np.sqrt(n[at])
            z[at] += g - (np.sqrt(n[at] + g * g) - root) / alpha * w
            n[at] += g * g
    w = weights(z, n)
    return found[w != 0], w[w != 0]


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
          epochs: int = 5, alpha: float = 3.0, beta: float = 1.0, l1: float = 5.0,
          l2: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes and weights learned from labelled texts.

    The documents' features are held by one task, so pass a bounded number of
    rows. Rows without a label are left out; no rows give no weights.
    """
    hashed = map_texts(labelled.filter(F.col(label_col).isNotNull()), [id_col, label_col], text_col,
                       lambda texts: {"features": [features(t).view(np.int32) for t in texts]},
                       {"features": "array<int>"})

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(id_col)
        at, w = fit([np.asarray(f, np.int32).view(np.uint32) for f in pdf.features],
                    pdf[label_col].to_numpy(np.float64), epochs, alpha, beta, l1, l2)
        return pd.DataFrame({"feature": at.astype(np.int64), "weight": w})

    model = hashed.groupBy().applyInPandas(run, "feature bigint, weight double").toPandas()
    return model.feature.to_numpy(np.uint32), model.weight.to_numpy(np.float64)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Probability that each whole text is toxic.

    One row per input row, repeated rows included. A null or empty text gets the
    score of the model's constant alone. Nothing but the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts):
        at, weights = shared.value
        out = []
        for text in texts:
            f = features(text)
            total = 0.0
            if len(at):
                i = np.searchsorted(at, f)
                i[i == len(at)] = 0
                total = float(weights[i[at[i] == f]].sum())
            out.append(1 / (1 + float(np.exp(-np.clip(total, -30, 30)))))
        return {"score": out}

    return map_texts(docs, [id_col], text_col, run, {"score": "double"})


def run_toxicity(spark: SparkSession, tables: str, max_labelled: int = 12_000) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth.

    ``max_labelled`` bounds the labelled documents that training uses; which are
    used follows from a hash of their id.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    chosen = (spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic").dropna()
              .filter(~held_out).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    model = train(docs.join(F.broadcast(chosen), "doc_id"))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
