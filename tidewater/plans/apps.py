"""Small stream applications over message topics: word count and odd-number sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table
from tidewater.sources.topics import json_records, string_field

# White space kept inside words: Unicode white space plus the ASCII
# information separators (\x1c-\x1f), which Python also treats as space.
_KEEP_SPACE = r"\s\x{1c}-\x{1f}"


def text_lines(records: DataFrame, topic_name: str = "text_lines") -> DataFrame:
    """Line text of records whose value is a JSON object with a string ``value`` field."""
    r = json_records(records, topic_name).where("_object")
    return r.select(string_field(F.col("_j"), "value").alias("line")).where(F.col("line").isNotNull())


def words(lines: DataFrame, tokenizer: str = "ascii") -> DataFrame:
    """One row per lower-cased word.

    ``ascii`` (default): delete every character other than ASCII letters,
    digits and white space, then split on the space character, so "don't"
    becomes "dont". ``unicode``: split on runs of non-word characters.
    """
    if tokenizer == "ascii":
        cleaned = F.regexp_replace("line", rf"(?U)[^A-Za-z0-9{_KEEP_SPACE}]", "")
        parts = F.split(cleaned, " ")
    else:
        parts = F.split(F.col("line"), r"(?U)\W+")
    return lines.select(F.explode(parts).alias("word")).where(F.col("word") != "") \
        .select(F.lower("word").alias("word"))


def word_count(records: DataFrame, tokenizer: str = "ascii") -> DataFrame:
    """Occurrences of each word across the text-line topic."""
    return words(text_lines(records), tokenizer).groupBy("word").agg(F.count("*").alias("count"))


def sum_odd(records: DataFrame, topic_name: str = "numbers") -> DataFrame:
    """Sum of odd integer values per record key (negatives included; junk skipped).

    A sum that a BIGINT cannot hold is null, and so is a key whose numbers all exceed 38 digits.
    """
    r = records.where((F.col("topic") == topic_name) & F.col("value").rlike(r"^-?[0-9]+$"))
    odd = F.substring(F.col("value"), -1, 1).isin("1", "3", "5", "7", "9")
    return r.where(odd).groupBy("key").agg(F.sum(F.col("value").try_cast("decimal(38,0)")).try_cast("bigint").alias("sum"))


def run_word_count(spark: SparkSession, tables: str) -> DataFrame:
    return word_count(read_table(spark, tables, "topic_records"))


def run_sum_odd(spark: SparkSession, tables: str) -> DataFrame:
    return sum_odd(read_table(spark, tables, "topic_records"))


SUM_ODD_SQL = """
SELECT "key", sum(value::BIGINT) AS "sum" FROM topic_records
WHERE topic = 'numbers' AND regexp_full_match(value, '-?[0-9]+') AND value::HUGEINT % 2 <> 0 GROUP BY "key"
"""
