"""User-defined aggregates that stay balanced on hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def custom_agg(df: DataFrame, keys: Sequence[str], partial: Callable[[pd.DataFrame], pd.DataFrame],
               merge: Callable[[pd.DataFrame], pd.DataFrame], partial_schema: str, schema: str,
               spread: int = 32) -> DataFrame:
    """Aggregate with Python functions in two steps.

    ``partial`` reduces a pandas batch of one group's rows to a few rows of
    ``partial_schema`` (keys included); ``merge`` combines partial rows of one
    group into the result (``schema``). Rows are first spread over ``spread``
    salted sub-groups per key, so a key holding most rows is reduced by many
    tasks before the merge sees only partial rows.
    """
    keys = list(keys)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(spread)))
    parts = salted.groupBy(*keys, "_salt").applyInPandas(lambda p: partial(p.drop(columns="_salt")), partial_schema)
    return parts.groupBy(*keys).applyInPandas(merge, schema)
