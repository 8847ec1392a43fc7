"""Key, domain and duplicate checks, and deterministic one-row-per-key dedupe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """A load found rows that break a declared key or domain."""


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the greatest row in column order.

    Expressed as an aggregate of ``max(struct(row))`` rather than a window, so
    the partial aggregate collapses repeated keys before the shuffle and a hot
    key never lands whole in one task.  Exact repeats collapse; among rows that
    differ the choice is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with ``n_rows``; NULL keys group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
    return df.where(cond)


def repeated_key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys in two or more rows: ``n_rows`` and ``n_distinct`` whole rows (NULLs equal).

    Two aggregates: whole rows first (grouping treats NULLs as equal), then
    keys; both are partial-aggregated, so repeated rows shrink map-side.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.groupBy(*keys)
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def enum_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Values outside ``allowed`` (compared exactly; NULL is allowed), with counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_table(df: DataFrame, keys: Sequence[str], name: str,
                domains: dict[str, Sequence[str]] | None = None) -> None:
    """Raise ``DataQualityError`` on a NULL or repeated key, or a value outside its domain.

    One aggregate over the keys finds all three (NULL keys group together;
    a domain violation marks its key), and only up to five offending keys
    reach the driver, so a load is validated with a single pass.
    """
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    cond = (F.col("n_rows") > 1) | any_null
    for column, allowed in (domains or {}).items():
        flag = f"_bad_{column}"
        aggs.append(F.max(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed))).alias(flag))
        cond = cond | F.col(flag)
    bad = df.groupBy(*keys).agg(*aggs).where(cond).limit(5).collect()
    if bad:
        raise DataQualityError(
            f"{name}: NULL or repeated key {list(keys)} or value outside "
            f"{ {c: list(v) for c, v in (domains or {}).items()} }, e.g. {[r.asDict() for r in bad]}"
        )


def check_keys(df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise ``DataQualityError`` if a key is NULL or repeated."""
    check_table(df, keys, name)


def check_domain(df: DataFrame, column: str, allowed: Sequence[str], name: str) -> None:
    """Raise ``DataQualityError`` if ``column`` holds a value outside ``allowed``."""
    bad = enum_violations(df, column, allowed).limit(5).collect()
    if bad:
        raise DataQualityError(f"{name}: {column} outside {list(allowed)}, e.g. {[r[column] for r in bad]}")
