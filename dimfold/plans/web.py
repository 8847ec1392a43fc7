"""The raw web event log: typed ingest with quarantine, per-source checks,
out-of-window reports, approximate dashboards and top users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimfold.functions.columns import date_lit, is_valid_event_time, row_digest
from dimfold.operators.sessions import sessions
from dimfold.sources import storage
from dimfold.sources.tables import read_table
from dimfold.sources.web_events import host_source, parse_events, rejected_events, user_hits, valid_events

MONTH_START = dt.date(2023, 1, 1)
MONTH_END = dt.date(2023, 1, 31)


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "web_events")


def web_events_host_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULL users, bad times and repeated rows per source tag.

    Rows are told apart by a digest, so URLs are read but never shuffled.
    """
    ev = _events(spark, source_dir)
    tagged = ev.select(
        row_digest(ev.columns).alias("_row"), host_source(F.col("host")).alias("source"), F.col("user_id").isNull().alias("_null_user"),
        (~F.coalesce(is_valid_event_time("event_time"), F.lit(False))).alias("_bad_time"),
    ).groupBy("_row", "source", "_null_user", "_bad_time").agg(F.count(F.lit(1)).alias("_n"))
    return tagged.groupBy("source").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("_null_user"), F.col("_n")).otherwise(0)).alias("n_null_user"),
        F.sum(F.when(F.col("_bad_time"), F.col("_n")).otherwise(0)).alias("n_bad_time"),
        (F.sum("_n") - F.count(F.lit(1))).alias("n_repeated"),
    )


def web_events_out_of_window(spark: SparkSession, source_dir: str, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """Valid events dated outside the month being loaded, per day."""
    ev = valid_events(_events(spark, source_dir))
    out = ev.where((F.col("event_day") < date_lit(start)) | (F.col("event_day") > date_lit(end)))
    return out.groupBy("event_day").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


def approx_daily_distinct_users(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct signed-in users per day (1% standard error)."""
    ev = valid_events(_events(spark, source_dir).where(F.col("user_id").isNotNull()))
    return ev.groupBy("event_day").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_hits_per_user_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of hits per active user per day (rank error 1/accuracy)."""
    ev = valid_events(_events(spark, source_dir).where(F.col("user_id").isNotNull()))
    per_user = ev.groupBy("event_day", "user_id").agg(F.count(F.lit(1)).alias("hits"))
    q = per_user.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.percentile_approx("hits", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("event_day", "n_users", *[F.col("_q")[i].cast("long").alias(n) for i, n in
                                                enumerate(["p50", "p90", "p99"])])


def top_users_by_hits(spark: SparkSession, source_dir: str, k: int = 20, start=MONTH_START, end=MONTH_END) -> DataFrame:
    """The k users with the most hits in the month (ties by id), with active days."""
    per_user = user_hits(_events(spark, source_dir), start, end).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("day").cast("int").alias("active_days")
    )
    top = per_user.orderBy(F.col("hits").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("hits").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "hits", "active_days")


def web_events_ingest_job(spark: SparkSession, source_dir: str, warehouse: str, load_id: str | None = None) -> DataFrame:
    """Typed events written by ``event_day`` (replacing those days); bad rows quarantined.

    Rejected rows are kept by ``load_id`` (default: today's date), which a rerun replaces.
    """
    raw = _events(spark, source_dir)
    root = warehouse.rstrip("/")
    storage.write_period(rejected_events(raw), f"{root}/web_events_quarantine", "load_id", load_id or dt.date.today().isoformat())
    typed = parse_events(raw)
    storage.write_periods(typed, f"{root}/web_events", ["event_day"], sort_within=["host", "event_time"])
    return spark.read.schema(typed.schema).parquet(f"{root}/web_events").select(
        "url", "referrer", "user_id", "device_id", "host", "event_time", "event_day"
    )


def web_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each signed-in user's visits: start, end, hits and landing page."""
    events = read_table(spark, source_dir, "web_events")
    return sessions(parse_events(events.where(F.col("user_id").isNotNull())))


def web_sessions_job(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Store all sessions by the day they start on; a day that has none any more is emptied."""
    path = f"{warehouse.rstrip('/')}/web_sessions"
    found = web_sessions(spark, source_dir).withColumn("session_day", F.to_date("session_start"))
    stored = storage.stored_periods(spark, path, "session_day")
    if stored:
        days = {str(r[0]) for r in found.select("session_day").distinct().collect()}  # one row per day of the log
        for day in set(stored) - days:
            storage.write_period(found.limit(0), path, "session_day", day)
    storage.write_periods(found, path, ["session_day"], sort_within=["user_id", "session_start"])
    return storage.read_periods(spark, path, found.schema, "session_day").drop("session_day")
