"""Visits: runs of a user's hits with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(hits: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """``(user_id, event_time, url)`` hits -> one row per session.

    A hit at most ``pause`` after the one before belongs to the same session.
    Two hits inside one window of that length always do, so hits are first added
    up by user and window, which keeps even a crawler's millions of hits to one
    row per half hour; only those rows are put in order.
    """
    first = F.min(F.struct("event_time", F.col("url").isNull(), "url")).alias("first")  # a null url only if there is no other
    parts = hits.groupBy("user_id", F.window("event_time", pause)).agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count("*").alias("n"), first)
    in_order = Window.partitionBy("user_id").orderBy("start")
    joins = F.col("start") <= F.lag("end").over(in_order) + F.expr(f"interval {pause}")
    return (
        parts.withColumn("opens", F.when(joins, 0).otherwise(1))
        .withColumn("session", F.sum("opens").over(in_order))
        .groupBy("user_id", "session")
        .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("n_hits"), F.min("first").alias("first"))
        .select("user_id", "session_start", "session_end", "n_hits", F.col("first.url").alias("first_url"))
    )
