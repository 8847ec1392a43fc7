"""Who was active when: date lists, bitmaps, active counts, retention, streaks
and monthly hit arrays over the web event log (January 2023 by default)."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators import activity as act
from dimfold.operators import metric_arrays as ma
from dimfold.operators.quality import check_keys
from dimfold.sources import storage
from dimfold.sources.tables import read_table
from dimfold.sources.web_events import active_user_days, user_hits

MONTH_START = dt.date(2023, 1, 1)
MONTH_END = dt.date(2023, 1, 31)
METRIC_NAME = "site_hits"

USERS_CUMULATED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("dates_active", T.ArrayType(T.DateType())),
    T.StructField("date", T.DateType()),
])
ARRAY_METRICS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("month_start", T.DateType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_array", T.ArrayType(T.IntegerType())),
])
USERS_CUMULATED_TABLE = "users_cumulated"
ARRAY_METRICS_TABLE = "array_metrics"
BITMAPS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("datelist_int", T.LongType()), T.StructField("bits", T.StringType()),
    *(T.StructField(c, T.BooleanType()) for c in ("monthly_active", "weekly_active", "daily_active")), T.StructField("date", T.DateType()),
])
BITMAPS_TABLE = "activity_bitmaps"


def _d(x: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(x) if isinstance(x, str) else x


def day_sets(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Each signed-in user's distinct active days in ``[start, end]``."""
    return act.user_day_sets(active_user_days(read_table(spark, source_dir, "web_events"), start, end))


def month_hits(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    return user_hits(read_table(spark, source_dir, "web_events"), start, end)


# ------------------------------------------------------------------ read-only views


def datelists(spark: SparkSession, source_dir: str, as_of=MONTH_END, since=MONTH_START) -> DataFrame:
    """The date-list snapshot as of a day, rebuilt from the log in one aggregate."""
    return act.datelists_as_of(day_sets(spark, source_dir, since, as_of), as_of)


def datelist_snapshots(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Every daily date-list snapshot of ``[start, end]``, rebuilt from the log in one pass."""
    return act.datelist_backfill(day_sets(spark, source_dir, start, end), start, end)


def activity_bitmap(spark: SparkSession, source_dir: str, as_of=MONTH_END, since=MONTH_START) -> DataFrame:
    """32-day activity bitmap with monthly, weekly and daily flags (today = bit 31)."""
    return act.activity_bitmap(datelists(spark, source_dir, as_of, since), as_of)


def activity_bitmap_lag1(spark: SparkSession, source_dir: str, as_of=MONTH_END, since=MONTH_START) -> DataFrame:
    """The bitmap counted from yesterday, ignoring today and days before ``since``."""
    return act.activity_bitmap(datelists(spark, source_dir, as_of, since), as_of, lag_days=1, since=since)


def activity_active_counts(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Daily, weekly and monthly active users for every day of the range."""
    out = act.active_counts(day_sets(spark, source_dir, start, end), start, end)
    return out.select("day", *[F.col(c).cast("long").alias(c) for c in ("dau", "wau", "mau")])


def activity_weekly_rollup(spark: SparkSession, source_dir: str, as_of=MONTH_END, since=MONTH_START) -> DataFrame:
    """In which of the last five weeks each user was active, rolled up from the daily bitmaps."""
    return act.weekly_rollup(activity_bitmap(spark, source_dir, as_of, since))


def activity_growth_accounting(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """New, retained, resurrected, churned and stale users on every day of the range."""
    return act.growth_accounting(day_sets(spark, source_dir, start, end), start, end)


def activity_retention(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Day-N retention of users by the day they were first seen."""
    return act.retention(day_sets(spark, source_dir, start, end), start, end)


def activity_longest_streak(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Each user's longest run of consecutive active days."""
    return act.longest_streak(day_sets(spark, source_dir, start, end))


def metric_arrays(spark: SparkSession, source_dir: str, end=MONTH_END, month_start=MONTH_START) -> DataFrame:
    """Dense monthly hit arrays through ``end`` (slot i = hits on day i)."""
    return ma.metric_arrays(month_hits(spark, source_dir, month_start, end), month_start, end, METRIC_NAME)


def metric_array_unpadded(spark: SparkSession, source_dir: str, end=MONTH_END, month_start=MONTH_START) -> DataFrame:
    """Hit arrays that start on each user's first hit day (the unpadded layout)."""
    return ma.unpadded_metric_arrays(metric_arrays(spark, source_dir, end, month_start))


def metric_array_lengths(spark: SparkSession, source_dir: str, end=MONTH_END) -> DataFrame:
    """Histogram of unpadded array lengths (days since each user's first hit)."""
    return ma.array_length_histogram(metric_array_unpadded(spark, source_dir, end))


def metric_array_rollup(spark: SparkSession, source_dir: str, end=MONTH_END) -> DataFrame:
    """Total hits per metric and day, summed slot by slot over the dense arrays."""
    return ma.rollup_metric_arrays(metric_arrays(spark, source_dir, end))


def metric_array_rollup_3day(spark: SparkSession, source_dir: str, end=MONTH_END) -> DataFrame:
    """Slots 1-3 of the unpadded arrays summed and dated from the month start."""
    return ma.rollup_metric_arrays(metric_array_unpadded(spark, source_dir, end), n_slots=3)


# ---------------------------------------------------------------------- stateful jobs


def _table(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def read_users_cumulated(spark: SparkSession, warehouse: str, dates=None) -> DataFrame:
    return storage.read_periods(spark, _table(warehouse, USERS_CUMULATED_TABLE), USERS_CUMULATED, "date", dates)


EVENTS_PER_PARTITION = 1_000_000  # a user is repeated in every later day's snapshot


def write_datelists(spark: SparkSession, source_dir: str, warehouse: str, start: dt.date, end: dt.date, days: list[dt.date]) -> None:
    """Build the date-list snapshots of ``days`` from the hits since ``start`` and store them, one partition per day.

    Each user's set of days gives one row a day, so no key repeats if no user does,
    which is checked first, on the sets.
    """
    events = read_table(spark, source_dir, "web_events")
    parts = storage.partitions_for(spark, events.count(), EVENTS_PER_PARTITION)
    sets = act.user_day_sets(active_user_days(events, start, end).repartition(parts, "user_id")).persist(StorageLevel.DISK_ONLY)
    check_keys(sets, ["user_id"], USERS_CUMULATED_TABLE)
    snaps = act.datelist_backfill(sets, days[0], end).where(F.col("date").isin(days))
    storage.write_periods(snaps, _table(warehouse, USERS_CUMULATED_TABLE), ["date"], sort_within=["user_id"], rebalance=False)
    sets.unpersist()


def users_cumulated_backfill_job(spark: SparkSession, source_dir: str, warehouse: str,
                                 start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Write every daily date-list snapshot in ``[start, end]`` that is not stored yet.

    All missing days are computed in one closed-form pass and committed in one
    dynamic-overwrite job, so a stopped run leaves either nothing or whole
    days, and the next run continues from the first missing day.
    """
    s, e = _d(start), _d(end)
    path = _table(warehouse, USERS_CUMULATED_TABLE)
    stored = set(storage.stored_periods(spark, path, "date"))
    days = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
    missing = [d for d in days if d.isoformat() not in stored]
    if missing:
        write_datelists(spark, source_dir, warehouse, s, e, missing)
    return read_users_cumulated(spark, warehouse, days)


def users_cumulated_day_job(spark: SparkSession, source_dir: str, warehouse: str, day=MONTH_END,
                            first: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """Advance the date lists by one day: read snapshot ``day - 1``, write ``day``.

    Only the previous day's partition is read (partition pruning) and only the
    day's events are scanned; the snapshot for ``day`` is replaced, so a rerun
    writes the same partition.  The previous day must be stored unless this is
    the ``first`` day of the table.  A caller that has the day's hits per user
    passes them as ``counts``, and the log isn't read.
    """
    d = _d(day)
    path = _table(warehouse, USERS_CUMULATED_TABLE)
    prev = storage.read_previous(spark, path, USERS_CUMULATED, "date", d - dt.timedelta(days=1), first)
    today = (active_user_days(read_table(spark, source_dir, "web_events"), d, d) if counts is None else counts).select("user_id")
    snap = act.advance_datelists(prev, today, d)
    storage.write_period(snap, path, "date", d.isoformat(), sort_within=["user_id"],
                         check=lambda rows: check_keys(rows, ["user_id"], USERS_CUMULATED_TABLE))
    return read_users_cumulated(spark, warehouse, [d])


def array_metrics_slice(warehouse: str, month_start=MONTH_START, metric_name: str = METRIC_NAME) -> str:
    """Folder of one (month, metric) slice of the monthly arrays, versioned on its own."""
    return f"{_table(warehouse, ARRAY_METRICS_TABLE)}/month_start={_d(month_start).isoformat()}/metric_name={metric_name}"


_SLICE_SCHEMA = T.StructType([ARRAY_METRICS["user_id"], ARRAY_METRICS["metric_array"]])
_DAY_SCHEMA = T.StructType([ARRAY_METRICS["user_id"], T.StructField("slot", T.IntegerType()), T.StructField("count", T.IntegerType())])


def read_array_metrics(spark: SparkSession, warehouse: str, month_start=MONTH_START, metric_name: str = METRIC_NAME,
                       version: int | None = None) -> DataFrame:
    """One slice as of its newest committed (or the given) version, with its key columns.

    Days stored since the last complete version are merged in while reading.
    """
    path = array_metrics_slice(warehouse, month_start, metric_name)
    rows = storage.read_version(spark, path, _SLICE_SCHEMA, version)
    days = storage.changes(spark, path, version)
    if days:
        rows = ma.apply_day_counts(rows, spark.read.schema(_DAY_SCHEMA).parquet(*days.values()), sorted(map(int, days)))
    return rows.select("user_id", F.lit(_d(month_start)).alias("month_start"),
                       F.lit(metric_name).alias("metric_name"), "metric_array")


def _write_slice(df: DataFrame, warehouse: str, month_start, metric_name: str, version: int, check=None) -> None:
    storage.write_version(df.select("user_id", "metric_array"), array_metrics_slice(warehouse, month_start, metric_name),
                          version, check)


def metric_array_backfill_job(spark: SparkSession, source_dir: str, warehouse: str,
                              month_start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Rebuild a month's arrays from the raw log and store them as a new slice version.

    The result depends only on the log, so a restarted run writes the same
    rows.  Keys are unique by construction (one group per user), and the new
    version replaces every earlier row of that month and metric.
    """
    path = array_metrics_slice(warehouse, month_start)
    current = storage.latest_version(spark, path)
    dense = ma.metric_arrays(month_hits(spark, source_dir, month_start, end), month_start, end, METRIC_NAME)
    _write_slice(dense, warehouse, month_start, METRIC_NAME, (current or 0) + 1)
    return read_array_metrics(spark, warehouse, month_start)


def metric_array_update_job(spark: SparkSession, source_dir: str, warehouse: str, day=MONTH_END,
                            pad_late: bool = True, fold_after: int = 7, counts: DataFrame | None = None) -> DataFrame:
    """Write one day's hit counts into its month's arrays as a new slice version; returns the slots up to that day.

    The version holds only that day's counts, so a run writes as much as the day
    brought.  Once more than ``fold_after`` days stand beside the last complete version,
    a new complete one is written, which later reads start from.  Nothing is
    overwritten; rerunning any day replaces its own slot and leaves the others
    unchanged.  With ``pad_late=False`` (arrays without leading zeros) every version is complete.
    ``counts`` are the day's hits per user, if the caller has them.
    """
    d = _d(day)
    month_start = d.replace(day=1)
    path = array_metrics_slice(warehouse, month_start)
    version = (storage.latest_version(spark, path) or 0) + 1
    if counts is None:
        counts = ma.day_counts(month_hits(spark, source_dir, d, d), d)
    unique = lambda rows: check_keys(rows, ["user_id"], ARRAY_METRICS_TABLE)
    if pad_late and version > 1:
        slot = counts.select("user_id", F.lit(d.day).alias("slot"), F.col("count").cast("int").alias("count"))
        storage.write_change(slot, path, version, str(d.day), unique)
        if len(storage.changes(spark, path)) > fold_after:
            _write_slice(read_array_metrics(spark, warehouse, month_start), warehouse, month_start, METRIC_NAME, version + 1, unique)
    else:
        state = read_array_metrics(spark, warehouse, month_start)
        _write_slice(ma.advance_metric_arrays(state, counts, month_start, d, METRIC_NAME, pad_late=pad_late),
                     warehouse, month_start, METRIC_NAME, version, unique)
    stored = read_array_metrics(spark, warehouse, month_start)
    return stored.withColumn("metric_array", F.slice("metric_array", 1, d.day)) if pad_late else stored


def read_bitmaps(spark: SparkSession, warehouse: str, day=MONTH_END) -> DataFrame:
    """The activity bitmap stored for a day."""
    return storage.read_previous(spark, _table(warehouse, BITMAPS_TABLE), BITMAPS, "date", _d(day), False).drop("date")


def _store_bitmap(lists: DataFrame, warehouse: str, day: dt.date) -> None:
    storage.write_period(act.activity_bitmap(lists, day), _table(warehouse, BITMAPS_TABLE), "date", day.isoformat(), sort_within=["user_id"],
                         check=lambda rows: check_keys(rows, ["user_id"], BITMAPS_TABLE))


def activity_bitmap_job(spark: SparkSession, source_dir: str, warehouse: str, day=MONTH_END) -> DataFrame:
    """Rebuild the bitmap of one day from the log and store it; the daily run stores it from the date lists."""
    _store_bitmap(datelists(spark, source_dir, day), warehouse, _d(day))
    return read_bitmaps(spark, warehouse, day)


def weekly_rollup_from_store(spark: SparkSession, warehouse: str, day=MONTH_END) -> DataFrame:
    """In which of the last five weeks each user was active, from the bitmap stored for ``day`` alone."""
    return act.weekly_rollup(read_bitmaps(spark, warehouse, day))


def daily_activity_run(spark: SparkSession, source_dir: str, warehouse: str, day=MONTH_END,
                       first: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """The daily entry point: date lists to ``day``, arrays for ``day``, then the bitmap, which is stored too.

    Each step replaces what it writes, so a restarted run redoes the day with
    the same results; a month's arrays begin by themselves on its first day.
    Returns the bitmap published for ``day``.  ``counts`` are the day's hits per
    user, if the caller has them.
    """
    d = _d(day)
    lists = users_cumulated_day_job(spark, source_dir, warehouse, d, first, counts)
    metric_array_update_job(spark, source_dir, warehouse, d, counts=counts)
    _store_bitmap(lists, warehouse, d)
    return read_bitmaps(spark, warehouse, d)


def daily_activity_replay_job(spark: SparkSession, source_dir: str, warehouse: str, start=None, end=None) -> DataFrame:
    """Run the daily job over every day from ``start`` to ``end`` (default: the first and last day with a hit).

    The log is read once, into each day's hits per user, from which the days are run.
    A replay that was stopped goes on at the first day without a stored date
    list, after redoing the day before it, whose arrays may be missing.  Lists
    carry on over month ends; a month's arrays start on its first day.  Returns
    the arrays of all months replayed.
    """
    hits = user_hits(read_table(spark, source_dir, "web_events"), start, end).groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("count"))
    with storage.by_period(hits, _table(warehouse, "daily_hits"), "day") as (seen, counts):
        if not seen and (start is None or end is None):
            return spark.createDataFrame([], ARRAY_METRICS)
        s, e = _d(start or seen[0]), _d(end or seen[-1])
        days = [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
        stored = set(storage.stored_periods(spark, _table(warehouse, USERS_CUMULATED_TABLE), "date"))
        done = next((i for i, d in enumerate(days) if d.isoformat() not in stored), len(days))
        for d in days[max(done - 1, 0):]:
            daily_activity_run(spark, source_dir, warehouse, d, first=d == s, counts=counts(d))
    months = sorted({d.replace(day=1) for d in days})
    return functools.reduce(DataFrame.unionByName, (read_array_metrics(spark, warehouse, m) for m in months))
