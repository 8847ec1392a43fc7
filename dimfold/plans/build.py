"""Builds the whole warehouse from the raw tables, table by table, and reports what each holds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators import dimensions as dim
from dimfold.operators import facts as fx
from dimfold.operators import graph as g
from dimfold.operators import metric_arrays as ma
from dimfold.plans import activity, actors, facts, graph
from dimfold.sources import storage

REPORT = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType()), T.StructField("n_repeated_keys", T.LongType())])
REPORT_TABLE = "warehouse_build"


def _actors(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    actors.write_snapshots(spark, source_dir, warehouse, actors.FIRST_YEAR, actors.LAST_YEAR)
    return actors.read_actors(spark, warehouse, range(actors.FIRST_YEAR, actors.LAST_YEAR + 1))


def _history(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """The type-2 history, from the snapshots stored before it."""
    stored = actors.read_actors(spark, warehouse, range(actors.FIRST_YEAR, actors.LAST_YEAR + 1))
    history = dim.scd2_from_snapshots(stored.select("actorid", "current_year", "quality_class", "is_active"), actors.LAST_YEAR)
    storage.write_period(history, f"{warehouse}/{actors.HISTORY_TABLE}", "snapshot_year", actors.LAST_YEAR, sort_within=["actorid", "start_year"])
    return actors.read_history(spark, warehouse, actors.LAST_YEAR)


def _date_lists(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    first, last = activity.MONTH_START, activity.MONTH_END
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    activity.write_datelists(spark, source_dir, warehouse, first, last, days)
    return activity.read_users_cumulated(spark, warehouse)


# in the order in which they are built: name, how, and the key by which stored rows are
# searched for repeats (none for the largest tables, whose load raises before it would store one)
TABLES: list[tuple[str, Callable[[SparkSession, str, str], DataFrame], list[str]]] = [
    ("actors", _actors, ["actorid", "current_year"]),
    ("actors_history_scd", _history, ["actorid", "start_year"]),
    ("vertices", graph.graph_vertices_job, g.VERTEX_KEY),
    ("edges", graph.graph_edges_job, []),
    ("fct_game_details", facts.fact_game_details_load_job, fx.DECLARED_KEY),
    ("users_cumulated", _date_lists, []),
    ("array_metrics", activity.metric_array_backfill_job, ma.KEYS),
]


def warehouse_build_job(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Build all seven tables and return ``(table_name, n_rows, n_repeated_keys)``.

    A table is reported once it is stored.  A build that was stopped goes on at the
    first table without a report; after a complete build, the next run builds
    every table anew, replacing its rows.
    """
    root = warehouse.rstrip("/")
    builds = f"{root}/{REPORT_TABLE}"
    begun = [int(b) for b in (n.removeprefix("build=") for n in storage.list_children(spark, builds)) if b.isdigit()]
    build = max(begun, default=1)
    done = storage.stored_periods(spark, f"{builds}/build={build}", "table_name")
    if len(done) == len(TABLES):
        build, done = build + 1, []
    path = f"{builds}/build={build}"
    for name, make, key in TABLES:
        if name not in done:
            stored = make(spark, source_dir, root)
            if key:
                keys = stored.groupBy(*key).agg(F.count("*").alias("n_rows"))
                report = keys.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), F.count_if(F.col("n_rows") > 1).alias("n_repeated_keys"))
            else:
                report = stored.agg(F.count("*").alias("n_rows"), F.lit(0).cast("long").alias("n_repeated_keys"))
            storage.write_period(report.withColumn("table_name", F.lit(name)), path, "table_name", name)
    return storage.read_periods(spark, path, REPORT, "table_name").select(*REPORT.names)
