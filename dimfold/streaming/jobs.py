"""Streaming jobs: date lists, monthly hit arrays, daily hits per host, and
the player-game fact load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators import facts as fx
from dimfold.operators import metric_arrays as ma
from dimfold.sources import storage
from dimfold.sources.tables import stream_table
from dimfold.sources.web_events import user_hits, valid_events

MONTH_START = dt.date(2023, 1, 1)
MONTH_END = dt.date(2023, 1, 31)
METRIC_NAME = "site_hits"


def _run(stream: DataFrame, name: str, warehouse: str, mode: str, keys: Sequence[str] | None = None,
         until_done: bool = True):
    """Start ``stream`` with a replay-safe changelog sink under ``warehouse/name``.

    With ``keys``, old batches are folded now and then into the latest row per key.
    """
    root = warehouse.rstrip("/")
    table = f"{root}/{name}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        storage.write_changelog_batch(batch, table, batch_id)
        if keys:
            storage.fold_changelog(batch.sparkSession, table, batch.schema, keys)

    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .foreachBatch(sink)
    )
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


DATELISTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("days", T.ArrayType(T.DateType())),
])
HOST_DAY_USERS = T.StructType([
    T.StructField("event_day", T.DateType()),
    T.StructField("host", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("n", T.LongType()),
])


def users_cumulated_stream(spark: SparkSession, source_dir: str, warehouse: str, start=MONTH_START,
                           end=MONTH_END, until_done: bool = True, max_files_per_trigger: int | None = None
                           ) -> DataFrame:
    """Keep each user's active-date set current as events arrive.

    A streaming aggregation per user holds the set of its days (at most one
    entry per day of the range); each micro-batch emits the users it changed.
    Returns the current lists as of ``end``, newest day first.
    """
    hits = user_hits(stream_table(spark, source_dir, "web_events", max_files_per_trigger), start, end)
    sets = hits.groupBy("user_id").agg(F.array_sort(F.collect_set("day")).alias("days"))
    _run(sets, "users_cumulated_stream", warehouse, "update", ["user_id"], until_done=until_done)
    return read_users_cumulated_stream(spark, warehouse, end)


def read_users_cumulated_stream(spark: SparkSession, warehouse: str, as_of=MONTH_END) -> DataFrame:
    cur = storage.read_changelog(spark, f"{warehouse.rstrip('/')}/users_cumulated_stream", DATELISTS, ["user_id"])
    d = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    return cur.select(F.col("user_id").cast("string").alias("user_id"), F.reverse("days").alias("dates_active"),
                      d.alias("date"))


def metric_array_stream(spark: SparkSession, source_dir: str, warehouse: str, month_start=MONTH_START,
                        end=MONTH_END, until_done: bool = True, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """Keep each user's monthly hit array current: the batch array builder as a streaming aggregation."""
    hits = user_hits(stream_table(spark, source_dir, "web_events", max_files_per_trigger), month_start, end)
    arrays = ma.metric_arrays(hits, month_start, end, METRIC_NAME)
    _run(arrays, "array_metrics_stream", warehouse, "update", ma.KEYS, until_done=until_done)
    return read_metric_array_stream(spark, warehouse)


ARRAY_METRICS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("month_start", T.DateType()),
    T.StructField("metric_name", T.StringType()), T.StructField("metric_array", T.ArrayType(T.IntegerType())),
])


def read_metric_array_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """The current monthly arrays kept by ``metric_array_stream``."""
    return storage.read_changelog(spark, f"{warehouse.rstrip('/')}/array_metrics_stream", ARRAY_METRICS, ma.KEYS)


def web_events_daily_hits_stream(spark: SparkSession, source_dir: str, warehouse: str,
                                 until_done: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hits and exact distinct signed-in users per day and host, from a stream.

    Exact distinct counts need the users themselves, so the state is one
    counter per (day, host, user) spread over the state store's partitions;
    the final per-(day, host) totals are a small batch aggregate on read.
    """
    ev = valid_events(stream_table(spark, source_dir, "web_events", max_files_per_trigger))
    per_user = ev.groupBy("event_day", F.lower("host").alias("host"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    _run(per_user, "web_events_day_host_users", warehouse, "update", ["event_day", "host", "user_id"], until_done=until_done)
    return read_daily_hits(spark, warehouse)


def read_daily_hits(spark: SparkSession, warehouse: str) -> DataFrame:
    cur = storage.read_changelog(spark, f"{warehouse.rstrip('/')}/web_events_day_host_users", HOST_DAY_USERS,
                                 ["event_day", "host", "user_id"])
    return cur.groupBy("event_day", "host").agg(
        F.sum("n").cast("long").alias("n_events"), F.count("user_id").alias("n_users")
    )


def fact_game_details_stream(spark: SparkSession, source_dir: str, warehouse: str, until_done: bool = True,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Load box scores into the fact table as they arrive.

    Rows whose game is known enter streaming deduplication (the first row of a
    key is kept) and are derived exactly as in the batch load.  A row that comes
    before its game leaves no key behind, so it loads when it is sent again.
    """
    from dimfold.sources.tables import read_table

    games = read_table(spark, source_dir, "games")
    known = games.select("game_id").distinct()
    details = stream_table(spark, source_dir, "game_details", max_files_per_trigger).join(known, "game_id", "left_semi").dropDuplicates(fx.GRAIN)
    facts = fx.fact_rows(details, games, deduped=True)
    _run(facts, "fct_game_details_stream", warehouse, "append", until_done=until_done)
    return read_fact_stream(spark, warehouse, facts.schema)


def read_fact_stream(spark: SparkSession, warehouse: str, schema: T.StructType) -> DataFrame:
    """The fact rows loaded so far by ``fact_game_details_stream``."""
    table = f"{warehouse.rstrip('/')}/fct_game_details_stream"
    if not storage.list_children(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", table).parquet(table).select(*fx.FACT_COLUMNS)
