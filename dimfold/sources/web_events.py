"""Parsing raw web events into dated activity rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.functions.columns import date_lit, event_day, event_timestamp, is_typed_event_time, is_valid_event_time

# Source tags for site hosts, compared after trimming and lower-casing.
HOST_SOURCES = {
    "www.lumenlearn.test": "web",
    "lumenlearn.test": "web",
    "api.lumenlearn.test": "api",
    "admin.lumenlearn.test": "admin",
}
OTHER_SOURCE = "other"


def with_event_day(events: DataFrame) -> DataFrame:
    """Add ``event_day`` (NULL when ``event_time`` is malformed)."""
    return events.withColumn("event_day", event_day("event_time"))


def valid_events(events: DataFrame) -> DataFrame:
    """Rows whose ``event_time`` is well formed, with ``event_day`` added."""
    return events.where(is_valid_event_time("event_time")).withColumn(
        "event_day", F.substring("event_time", 1, 10).try_cast("date")
    )


def _day_range_on_text(start, end):
    """The same day range as a string range on ``event_time``, which Parquet can prune.

    Well-formed times begin with 'YYYY-MM-DD', so text order is time order.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_time") >= _as_date(start).isoformat())
    if end is not None:
        cond = cond & (F.col("event_time") < (_as_date(end) + dt.timedelta(days=1)).isoformat())
    return cond


def _as_date(d):
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def user_hits(events: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """``(user_id, day)`` per signed-in hit, repeats kept, days limited to [start, end].

    The day filter is written on the raw text so the Parquet scan can use it.
    """
    out = valid_events(events.where(F.col("user_id").isNotNull() & _day_range_on_text(start, end)))
    if start is not None:
        out = out.where(F.col("event_day") >= date_lit(start))
    if end is not None:
        out = out.where(F.col("event_day") <= date_lit(end))
    return out.select("user_id", F.col("event_day").alias("day"))


def active_user_days(events: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Distinct ``(user_id, day)`` pairs; partial aggregation absorbs heavy users."""
    return user_hits(events, start, end).distinct()


def parse_events(events: DataFrame) -> DataFrame:
    """Typed events: ``event_time`` as timestamp_ntz, ``event_day``, lower-case host.

    Rows whose time cannot be typed (malformed, or an impossible time of day)
    are left to ``rejected_events``.
    """
    return events.where(is_typed_event_time("event_time")).select(
        "url",
        "referrer",
        "user_id",
        "device_id",
        F.lower("host").alias("host"),
        event_timestamp("event_time").alias("event_time"),
        event_day("event_time").alias("event_day"),
    )


def rejected_events(events: DataFrame) -> DataFrame:
    """Raw rows that ``parse_events`` drops, with the reason."""
    return events.where(~F.coalesce(is_typed_event_time("event_time"), F.lit(False))).withColumn(
        "reason",
        F.when(F.col("event_time").isNull(), F.lit("null_event_time")).otherwise(F.lit("bad_event_time")),
    )


def host_source(host) -> F.Column:
    """Map a host name to its source tag (case and padding ignored)."""
    h = F.lower(F.trim(host if not isinstance(host, str) else F.col(host)))
    out = None
    for name, tag in HOST_SOURCES.items():
        out = F.when(h == name, F.lit(tag)) if out is None else out.when(h == name, F.lit(tag))
    return out.otherwise(F.lit(OTHER_SOURCE))
