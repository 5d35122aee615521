"""Benchmark passages found in training documents through a positional inverted index.

The index lists where the rarest terms of each benchmark passage stand in the documents.
Their positions, less their offsets in the passage, must meet at one place of a document.
Only those places are compared word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tidewater.llm.texts import let, stored
from tidewater.sources.tables import read_table

# Runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def exact_words(text) -> Column:
    """Words with A-Z in lower case."""
    return split_words(F.translate(text, ascii_uppercase, ascii_lowercase))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, slack: int = 3, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Passages of ``items`` in every whole text of ``docs``.

    An exact match is a run of ``window`` consecutive words of an item; of a
    shorter item all its words. A proximity match has three of an item's rarest
    terms (or all, if it has fewer) within ``slack`` words of their places.

    One row per input row, repeated rows included: the id column, ``n_words``,
    ``n_hit`` (words inside exact matches), ``items`` (ids with exact matches, sorted
    as text) and ``near_items`` (ids with proximity matches alone). Null or wordless
    texts match nothing, and so do null or wordless items.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    row_key = F.xxhash64("doc_id", "text")
    passages = (items.select(F.col(item_col).cast("string").alias("item_id"), exact_words(F.col(item_text)).alias("words"))
                .filter("item_id is not null and size(words) > 0").distinct()
                .withColumn("item", F.xxhash64("item_id", "words")))
    # Each word is put in lower case by itself, in all scripts: a term may find too much, never too little.
    terms = passages.select("item", "item_id", F.posexplode(F.transform("words", F.lower)).alias("offset", "term"))
    tokens = (rows.select(row_key.alias("row"), F.posexplode(split_words(F.col("text"))).alias("position", "word"))
              .select("row", "position", F.lower("word").alias("term")))

    # The documents are read twice, to count the terms and to post the rare ones, as all postings would outgrow them.
    counts = tokens.join(stored(terms.select("term").distinct(), "terms"), "term").groupBy("term").count()
    by_offset = (terms.join(counts, "term", "left").groupBy("item")
                 .agg(F.array_sort(F.collect_list(F.struct("offset", F.coalesce("count", F.lit(0)).alias("count"), "term")))
                      .alias("terms")))
    length = F.least(F.size("terms"), F.lit(window))
    by_count = lambda part: F.array_sort(F.transform(part, lambda t: F.struct(t["count"], t["offset"], t["term"])))
    windows = F.transform(F.sequence(F.lit(1), F.size("terms") - length + 1),
                          lambda s: by_count(F.slice("terms", s, length)))
    # A window with a term that no document has can't occur.
    possible = F.filter(windows, lambda w: w[0]["count"] > 0)
    anchors = stored(by_offset.select("item", F.least(F.size("terms"), F.lit(3)).alias("enough"), F.explode(F.array_distinct(
        F.flatten(F.transform(possible, lambda w: F.slice(w, 1, 3))))).alias("anchor"))
        .select("item", "enough", "anchor.term", "anchor.offset"), "anchors")

    places = (tokens.join(anchors, "term")
              .groupBy("row", "item", "enough", (F.col("position") - F.col("offset")).alias("start"))
              .agg(F.collect_set("offset").alias("offsets")))
    nearby = W.partitionBy("row", "item").orderBy("start").rangeBetween(0, slack)
    together = F.size(F.array_distinct(F.flatten(F.collect_list("offsets").over(nearby))))
    found = (places.withColumn("near", together >= F.col("enough")).filter("near")
             .groupBy("row", "item")
             .agg(F.collect_set(F.when(F.size("offsets") >= F.col("enough"), F.col("start"))).alias("starts"))
             .join(passages, "item").groupBy("row")
             .agg(F.collect_list(F.struct("item_id", "words", "starts")).alias("candidates")))

    def hits(c: Column, text_words: Column) -> Column:
        """Positions of the document inside exact matches of one candidate item."""
        size = F.least(F.size(c["words"]), F.lit(window))

        def at(start):
            equal = F.transform(c["words"], lambda w, i: F.coalesce(F.get(text_words, start + i) == w, F.lit(False)))
            begins = F.filter(F.sequence(F.lit(0), F.size(c["words"]) - size),
                              lambda s: F.forall(F.slice(equal, s + 1, size), lambda e: e))
            return F.flatten(F.transform(begins, lambda s: F.sequence(start + s, start + s + size - 1)))

        return F.array_distinct(F.flatten(F.transform(c["starts"], at)))

    ids = lambda m: F.array_sort(F.array_distinct(F.transform(m, lambda x: x["item_id"])))

    def summary(matches: Column) -> Column:
        exact = F.filter(matches, lambda m: F.size(m["hits"]) > 0)
        return F.struct(F.size(F.array_distinct(F.flatten(F.transform(exact, lambda m: m["hits"])))).alias("n_hit"),
                        ids(exact).alias("items"), F.array_except(ids(matches), ids(exact)).alias("near_items"))

    checked = rows.withColumn("row", row_key).join(found, "row", "left").select(
        "doc_id", "text", F.when(F.col("candidates").isNotNull(), let(exact_words(F.col("text")), lambda ws: let(
            F.transform("candidates", lambda c: F.struct(c["item_id"].alias("item_id"), hits(c, ws).alias("hits"))),
            summary))).alias("found"))
    none = F.array().cast("array<string>")
    return checked.select(
        F.col("doc_id").alias(id_col), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("found.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("found.items", none).alias("items"), F.coalesce("found.near_items", none).alias("near_items"))


# A document is contaminated if at least one in twenty of its words lies in a passage.
CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def run_decontamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in all documents, and which documents they contaminate."""
    found = find_passages(read_table(spark, tables, "documents"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        F.expr(CONTAMINATED).alias("contaminated"), F.size("near_items").cast("long").alias("n_near"))
