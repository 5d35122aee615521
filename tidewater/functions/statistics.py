"""Statistics from sums, which can be added up over parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def deviation_of_sums(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from the count, sum and sum of squares of whole numbers; null for fewer than two.

    The subtraction is done in whole numbers, so no digit is lost in it.
    """
    n19, s38 = n.cast("decimal(19,0)"), total.cast("decimal(38,0)")
    spread = (n19 * squares.cast("decimal(38,0)") - s38 * s38).cast("double")
    return F.sqrt(spread / F.when(n > 1, n.cast("double") * (n - 1)))


def merged_deviation(parts: Column) -> Column:
    """Sample standard deviation of parts given as structs of ``n``, ``mean`` and ``var`` (of the population); null for fewer than two."""
    add = lambda f: F.aggregate(parts, F.lit(0.0), lambda total, p: total + F.when(p.n > 0, f(p)).otherwise(0.0))
    n = add(lambda p: p.n.cast("double"))
    mean = add(lambda p: p.n * p.mean) / F.nullif(n, F.lit(0.0))
    spread = add(lambda p: p.n * (p["var"] + (p.mean - mean) * (p.mean - mean)))
    return F.when(n > 1, F.sqrt(spread / F.nullif(n - 1, F.lit(0.0))))
