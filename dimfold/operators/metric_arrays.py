"""Monthly metric arrays: one row per entity, month and metric, one slot per day.

Slot ``i`` (1-based) holds the metric for day ``month_start + i - 1``.  Arrays are
built with one conditional count per slot inside a single hash aggregate, so a
heavy entity's hits are folded map-side before the shuffle and no per-day rows
are materialised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.functions.columns import date_lit, typed_empty_array

KEYS = ["user_id", "month_start", "metric_name"]
MAX_SLOTS = 31


def _as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def _same_month(a: dt.date, b: dt.date) -> bool:
    return (a.year, a.month) == (b.year, b.month)


def metric_arrays(hits: DataFrame, month_start: dt.date | str, end: dt.date | str, metric_name: str,
                  key: str = "user_id", day: str = "day") -> DataFrame:
    """Dense arrays from ``month_start`` to ``end``: slot i = hits on day i, 0 when idle.

    ``hits`` has one row per counted event.  Closed form of folding
    ``advance_metric_arrays`` (padded) over the month.
    """
    ms, e = _as_date(month_start), _as_date(end)
    n = (e - ms).days + 1
    if n < 1 or not _same_month(ms, e):
        raise ValueError("end must fall within the month of month_start")
    idx = F.datediff(F.col(day), F.lit(ms))
    scoped = hits.where((F.col(day) >= F.lit(ms)) & (F.col(day) <= F.lit(e))).select(key, idx.alias("_idx"))
    slots = [F.count_if(F.col("_idx") == i).cast("int") for i in range(n)]
    return scoped.groupBy(key).agg(F.array(*slots).alias("metric_array")).select(
        key, F.lit(ms).alias("month_start"), F.lit(metric_name).alias("metric_name"), "metric_array"
    )


def unpadded_metric_arrays(dense: DataFrame) -> DataFrame:
    """Arrays that start at each entity's first non-zero slot (the unpadded layout)."""
    first = F.array_position(F.transform("metric_array", lambda x: x > 0), True)
    return dense.where(first > 0).withColumn(
        "metric_array", F.slice("metric_array", first.cast("int"), (F.size("metric_array") - first + 1).cast("int"))
    )


def day_counts(hits: DataFrame, day: dt.date | str, key: str = "user_id", day_col: str = "day") -> DataFrame:
    """``(key, count)`` of hits on one day."""
    return hits.where(F.col(day_col) == date_lit(day)).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def advance_metric_arrays(state: DataFrame, counts: DataFrame, month_start: dt.date | str, day: dt.date | str,
                          metric_name: str, pad_late: bool = True, key: str = "user_id") -> DataFrame:
    """Write one day's counts into the month's arrays.

    ``state`` rows of other months or metrics pass through untouched.  With
    ``pad_late`` (the default) slot ``day_of_month`` is written: earlier slots are
    zero-filled, later slots stay as they are, a rerun of a day rewrites the same
    slot, and a new entity gets leading zeros.  With ``pad_late=False`` the count is appended to the
    existing array and a new entity starts a one-slot array (the unpadded
    layout, which only stays aligned when every day is loaded exactly once).
    Returns only the month's rows for this metric, each stored entity among them.
    """
    ms, d = _as_date(month_start), _as_date(day)
    pos = (d - ms).days
    if pos < 0 or not _same_month(ms, d):
        raise ValueError("day must fall within the month of month_start")
    scoped = state.where((F.col("month_start") == F.lit(ms)) & (F.col("metric_name") == F.lit(metric_name)))
    prev = scoped.select(F.col(key), F.col("metric_array").alias("_prev"))
    today = counts.select(F.col(key), F.col("count").cast("int").alias("_count"))
    joined = prev.join(today, key, "full")
    count = F.coalesce(F.col("_count"), F.lit(0))
    if pad_late:
        old = F.coalesce(F.col("_prev"), typed_empty_array("int"))
        head = F.slice(old, 1, pos) if pos > 0 else typed_empty_array("int")
        head = F.concat(head, F.array_repeat(F.lit(0), F.lit(pos) - F.size(head)))
        tail = F.slice(old, pos + 2, MAX_SLOTS)
        arr = F.concat(head, F.array(count), tail)
    else:
        arr = F.when(F.col("_prev").isNull(), F.array(count)).otherwise(F.concat(F.col("_prev"), F.array(count)))
    return joined.select(key, F.lit(ms).alias("month_start"), F.lit(metric_name).alias("metric_name"),
                         arr.alias("metric_array"))


def apply_day_counts(state: DataFrame, counts: DataFrame, slots: list[int], key: str = "user_id") -> DataFrame:
    """Padded arrays ``(key, metric_array)`` with whole days written over them: ``counts`` holds (key, slot, count).

    Each of ``slots`` (1-based days) is replaced for every entity, 0 without a count; an array that ends
    before one of them is padded.  The same as ``advance_metric_arrays`` day after
    day, in one join.
    """
    if not slots:
        return state.select(key, "metric_array")
    days = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias("_days"))
    old = F.coalesce("metric_array", typed_empty_array("int"))
    end = F.greatest(F.size(old), F.lit(max(slots)))
    value = lambda i: F.when(i.isin(slots), F.try_element_at("_days", i)).otherwise(F.get(old, i - 1))
    return state.select(key, "metric_array").join(days, key, "full").select(
        key, F.transform(F.sequence(F.lit(1), end), lambda i: F.coalesce(value(i), F.lit(0)).cast("int")).alias("metric_array"))


def array_length_histogram(state: DataFrame) -> DataFrame:
    """Number of rows per array length."""
    return state.groupBy(F.size("metric_array").cast("int").alias("array_length")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def rollup_metric_arrays(state: DataFrame, n_slots: int | None = None) -> DataFrame:
    """Sum arrays slot by slot per metric and month, one row per slot dated by position.

    Slot sums are plain aggregates over ``try_element_at`` (a missing slot is
    NULL and ignored), so the roll-up is one hash aggregate with a tiny
    shuffle and no explode of the arrays.  By default every slot that some
    array reaches is returned; with ``n_slots`` exactly slots 1..n are
    returned, with a NULL total where no array reaches.
    """
    n = n_slots or MAX_SLOTS
    parts = []
    for i in range(1, n + 1):
        v = F.try_element_at("metric_array", F.lit(i))
        parts.append(F.struct(F.lit(i).alias("slot"), F.sum(v).cast("long").alias("total"),
                              F.count(v).alias("reached")))
    agg = state.groupBy("metric_name", "month_start").agg(F.array(*parts).alias("_slots"))
    out = agg.select("metric_name", "month_start", F.inline("_slots"))
    if n_slots is None:
        out = out.where(F.col("reached") > 0)
    return out.select("metric_name", "month_start",
                      F.date_add("month_start", F.col("slot") - 1).alias("day"), "total")
