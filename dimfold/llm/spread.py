"""Joining a small table to rows of which a few keys may hold a large part."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 64


def join_spread(rows: DataFrame, small: DataFrame, keys: list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """``rows`` plus the other columns of ``small``, which has one row per ``keys``; null equals null.

    The rows of a key are dealt to ``PARTS`` parts by ``spread_by``, and the small
    table's rows are copied to each, so no task takes a common key whole.
    """
    copied = small.select(*(F.col(k).alias(f"__{k}") for k in keys), *(c for c in small.columns if c not in keys),
                          F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("__copy"))
    dealt = rows.withColumn("__part", F.pmod(F.hash(spread_by), F.lit(PARTS)))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys), F.col("__part") == F.col("__copy"))
    return dealt.join(copied, same, how).drop("__part", "__copy", *(f"__{k}" for k in keys))
