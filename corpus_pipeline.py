"""Cleaning run for a training corpus: from raw documents to token ids.

Each stage takes the documents that the one before it kept, and returns those that it
keeps, with the same columns; the last returns the encoded documents. Stages are
written to Parquet in between, so a failure repeats one stage and not the run.

Nulls, repeated rows, empty tables and further columns are handled as the operators describe:
rows without an id are judged together, and repeated rows with an id become one row in the
second stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from tidewater.llm.decontamination import CONTAMINATED, find_passages
from tidewater.llm.language import OTHER, identify_documents
from tidewater.llm.near_duplicates import link_duplicates
from tidewater.llm.secret_scan import redact
from tidewater.llm.texts import only_ids, stored
from tidewater.llm.token_merging import encode_documents
from tidewater.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters, in an unknown language or in none that the evidence agrees on."""
    known = (F.col("n_letters") > 0) & (F.col("language") != OTHER) & (F.col("probability") >= 0.5)
    return only_ids(docs, identify_documents(docs).filter(known))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, compared by runs of five words.

    Of rows that share an id one stays, chosen by a hash of the text.
    """
    kept = only_ids(docs, link_duplicates(docs, shingle=5).filter("kept"))
    first = W.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    one = kept.filter("doc_id is not null").withColumn("__place", F.row_number().over(first)).filter("__place = 1")
    return one.drop("__place").union(kept.filter("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which at least one word in twenty lies in a benchmark passage."""
    found = find_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return only_ids(docs, found.filter(f"not ({CONTAMINATED})"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows the new text."""
    return redact(docs).withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType),
                                                         F.col("n_chars")))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
