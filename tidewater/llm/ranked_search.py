"""Ranked search: the documents that fit each query best, by exact whole-number scores.

Every document becomes a vector of impacts, one per query term that it holds, and a query's score is the
sum of its terms' impacts. The vectors are ordered by length and read in buckets of similar length. By the
Cauchy-Schwarz inequality no document of a bucket can score more than its length allows, so a query skips
buckets whose documents are all too short for its best results so far. Inside a bucket, the impacts of
the query's rarest terms tighten that bound for each document; only documents that still pass are scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window as W

from tidewater.llm.decontamination import exact_words
from tidewater.llm.texts import map_texts, stored, words
from tidewater.sources.tables import read_table

# Documents in a bucket, rare terms whose impacts are looked at one by one, and the longest vectors
# that set the first limits.
BUCKET, RAREST, FIRST = 2048, 4, 10_000


def blocks_of(items: DataFrame, most: int) -> Iterator[list[Row]]:
    """Queries in blocks of at most ``most`` terms in all, or of one query with more."""
    block, size = [], 0
    for item in items.toLocalIterator():
        if block and size + len(item.terms) > most:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.terms)
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``n``, the number of terms of each text, and the numbers and counts of those in ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(texts):
        found = [words(t) for t in texts]
        tallies = [Counter(map(known.value.get, ws)) for ws in found]
        for tally in tallies:
            tally.pop(None, None)
        return {"n": [len(ws) for ws in found], "terms": [list(t) for t in tallies], "counts": [list(t.values()) for t in tallies]}

    return map_texts(docs, ["doc_id"], "text", count, {"n": "bigint", "terms": "array<int>", "counts": "array<bigint>"})


def impact_vectors(profiles: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """Weighted impacts of each document's terms, and the length of the vector that they form."""
    id_type = profiles.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            counts = batch.column(3)
            sizes = counts.value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            n, tf = batch.column(1).to_numpy(), counts.flatten().to_numpy()
            terms = batch.column(2).flatten().to_numpy()
            norm = np.repeat(100 - 50 + 50 * n * n_docs // n_terms, sizes)
            impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * norm))
            squares = np.concatenate([[0.0], np.cumsum(impacts.astype(float) ** 2)])
            # The sums' rounding grows with the batch; a length a little too long loses nothing.
            length = np.sqrt(np.maximum(squares[ends] - squares[ends - sizes], 0) + 1e-9 * squares[-1])
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(length), pa.ListArray.from_arrays(offsets, pa.array(terms)),
                 pa.ListArray.from_arrays(offsets, pa.array(impacts))], ["doc_id", "length", "terms", "impacts"])

    return (profiles.filter("size(terms) > 0").select("doc_id", "n", "terms", "counts")
            .mapInArrow(run, f"doc_id {id_type}, length double, terms array<int>, impacts array<bigint>"))


class BestDocuments:
    """The best documents of each query among the buckets seen so far."""

    def __init__(self, queries: list[np.ndarray], limits: np.ndarray, k: int):
        self.queries, self.limits, self.k = queries, limits.copy(), k
        self.best: list[list[tuple]] = [[] for _ in queries]

    def add(self, ids: pa.Array, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        order = np.argsort(terms, kind="stable")
        rows, terms, impacts = np.repeat(np.arange(len(sizes)), sizes)[order], terms[order], impacts[order]
        for q, query in enumerate(self.queries):
            if math.sqrt(len(query)) * lengths.max() < self.limits[q]:
                continue
            lows, highs = np.searchsorted(terms, query), np.searchsorted(terms, query, "right")
            score, left = np.zeros(len(sizes), np.int64), lengths ** 2
            for low, high in zip(lows[:RAREST], highs[:RAREST], strict=True):
                score[rows[low:high]] += impacts[low:high]
                left[rows[low:high]] -= impacts[low:high].astype(float) ** 2
            rest = max(len(query) - RAREST, 0)
            # A little more than the bound, for the rounding of the lengths.
            open_ = score + np.sqrt(rest * np.maximum(left, 0) + 1e-6 * rest * lengths ** 2) >= self.limits[q]
            if not open_.any():
                continue
            for low, high in zip(lows[RAREST:], highs[RAREST:], strict=True):
                score[rows[low:high]] += impacts[low:high]
            found = np.flatnonzero(open_ & (score > 0) & (score >= self.limits[q]))
            if len(found) > self.k:
                found = found[score[found] >= np.partition(score[found], -self.k)[-self.k]]
            if len(found):
                new = [(-s, i is None, i) for s, i in zip(score[found].tolist(), ids.take(pa.array(found)).to_pylist(), strict=True)]
                self.best[q] = sorted(self.best[q] + new)[:self.k]
                if len(self.best[q]) == self.k:
                    self.limits[q] = max(self.limits[q], -self.best[q][-1][0])


def search_vectors(vectors: DataFrame, queries: list[np.ndarray], limits: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best documents of each query in every partition of ``vectors``, which are ordered by length."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, limits))
    id_type = vectors.schema["doc_id"].dataType

    def run(batches):
        found = BestDocuments(*shared.value, k)
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET):
                part = batch.slice(start, BUCKET)
                found.add(part.column(0), part.column(1).to_numpy(), part.column(2).value_lengths().to_numpy(),
                          part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy())
        rows = [(q, i, -s) for q, best in enumerate(found.best) for s, _, i in best]
        columns = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int32(), to_arrow_type(id_type), pa.int64()), strict=True)], ["query", "doc_id", "score"])

    return vectors.mapInArrow(run, f"query int, doc_id {id_type.simpleString()}, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text: str = "text", block_terms: int = 200_000) -> DataFrame:
    """The ``k`` best documents for each of ``items``: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Rare terms weigh more, repeats add less and less, and long documents count less per term. Documents with
    equal scores follow the order of their ids, null ids last; repeated rows are documents of their own.
    Queries are taken in blocks of ``block_terms`` terms, each against all documents. Rows of ``items`` that share
    an id, which may be null, form one query. Queries without a match have no rows, and so do empty tables.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    queries = (items.select(F.col(item_col).alias("item_id"), F.explode(exact_words(F.col(item_text).cast("string"))).alias("term"))
               .groupBy("item_id").agg(F.collect_set("term").alias("terms")))
    kinds = f"item_id {queries.schema['item_id'].dataType.simpleString()}, query int"
    results = None
    for block in blocks_of(queries, block_terms):
        vocabulary = {t.encode(): i for i, t in enumerate(sorted({t for item in block for t in item.terms}))}
        profiles = stored(term_counts(docs, vocabulary), "term_profiles")
        n_docs, n_terms = profiles.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, df in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        # Rarest terms first: they decide most.
        numbers = [np.array(sorted((vocabulary[t.encode()] for t in item.terms), key=lambda t: (-weights[t], t)), np.int32)
                   for item in block]
        vectors = impact_vectors(profiles, weights, n_docs, n_terms)
        longest = search_vectors(vectors.orderBy(F.desc("length")).limit(FIRST), numbers, np.zeros(len(block)), k)
        limits = np.zeros(len(block))
        for query, limit in (longest.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("limit"))
                             .filter(F.col("n") == k).select("query", "limit").toLocalIterator()):
            limits[query] = limit
        # Ids part vectors of equal length, of which copied documents may have many.
        ordered = vectors.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"))
        place = W.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        names = spark.createDataFrame([(item.item_id, q) for q, item in enumerate(block)], kinds)
        found = (search_vectors(ordered, numbers, limits, k).withColumn("rank", F.row_number().over(place))
                 .filter(F.col("rank") <= k).join(names, "query").select("item_id", "rank", "doc_id", "score"))
        results = found if results is None else results.union(found)
    if results is None:
        return spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, "
                                         f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint")
    return results


def run_ranked_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(read_table(spark, tables, "documents"), spark.read.parquet(f"{tables}/benchmark.parquet"))
