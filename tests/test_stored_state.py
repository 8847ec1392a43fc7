"""Stored periods: missing, half-written and rejected ones, reruns of earlier days, and month ends."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimfold.operators import graph as graph_ops
from dimfold.plans import activity, actors, facts, web
from dimfold.sources import storage


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_missing_previous_period_stops_the_job(spark, small_dir, warehouse):
    with pytest.raises(LookupError):
        activity.users_cumulated_day_job(spark, small_dir, warehouse, "2023-01-05")
    with pytest.raises(LookupError):
        actors.actors_cumulative_year_job(spark, small_dir, warehouse, 2000)
    with pytest.raises(LookupError):
        actors.actors_scd2_incremental_job(spark, small_dir, warehouse, 2000)


def test_the_first_period_starts_an_empty_warehouse(spark, small_dir, warehouse):
    first = activity.users_cumulated_day_job(spark, small_dir, warehouse, "2023-01-01", first=True)
    assert rows(first.select("user_id")) == rows(activity.datelists(spark, small_dir, "2023-01-01").select("user_id"))
    assert actors.actors_yearly_run(spark, small_dir, warehouse, 1970, first=True).count() == actors.actors_scd2(spark, small_dir, 1970).count()


def test_a_half_written_period_counts_as_missing(spark, small_dir, warehouse):
    os.makedirs(f"{warehouse}/users_cumulated/date=2023-01-02/_temporary/0")
    table = activity.users_cumulated_backfill_job(spark, small_dir, warehouse, "2023-01-01", "2023-01-03")
    assert table.select("date").distinct().count() == 3


def test_a_rejected_write_leaves_the_stored_period(spark, warehouse):
    path = f"{warehouse}/t"
    storage.write_period(spark.range(3), path, "day", 1)

    def refuse(staged):
        assert staged.count() == 5
        raise ValueError("refused")

    with pytest.raises(ValueError):
        storage.write_period(spark.range(5), path, "day", 1, check=refuse)
    assert spark.read.parquet(f"{path}/day=1").count() == 3
    storage.write_period(spark.range(5), path, "day", 1)
    assert spark.read.parquet(path).count() == 5


def test_rerunning_an_earlier_day_keeps_later_slots(spark, small_dir, warehouse):
    activity.metric_array_backfill_job(spark, small_dir, warehouse)
    before = rows(activity.read_array_metrics(spark, warehouse))
    day_ten = activity.metric_array_update_job(spark, small_dir, warehouse, "2023-01-10")
    assert day_ten.agg(F.max(F.size("metric_array"))).first()[0] == 10
    assert rows(activity.read_array_metrics(spark, warehouse)) == before


def test_the_daily_run_crosses_the_month_end(spark, small_dir, warehouse):
    for day, first in (("2023-01-31", True), ("2023-02-01", False)):
        activity.daily_activity_run(spark, small_dir, warehouse, day, first).collect()
    assert storage.latest_version(spark, activity.array_metrics_slice(warehouse, dt.date(2023, 2, 1))) == 1
    with pytest.raises(ValueError):
        activity.metric_arrays(spark, small_dir, "2023-02-01")


def test_rejected_rows_are_kept_by_load(spark, small_dir, warehouse):
    for load in ("a", "b", "b"):
        web.web_events_ingest_job(spark, small_dir, warehouse, load_id=load)
        facts.game_details_quarantine_job(spark, small_dir, warehouse, load_id=load)
    for table in ("web_events_quarantine", "game_details_quarantine"):
        assert storage.stored_periods(spark, f"{warehouse}/{table}", "load_id") == ["a", "b"]


def test_unsettled_ranks_are_refused(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (2, 3, 9.0), (3, 2, 9.0)], "src long, dst long, weight double")
    vertices = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    with pytest.raises(RuntimeError):
        graph_ops.pagerank(spark, vertices, edges, max_iterations=2)


def test_a_replay_continues_where_it_stopped(spark, small_dir, warehouse):
    actors.actors_cumulative_backfill_job(spark, small_dir, warehouse, 1999, 2010)
    path = f"{warehouse}/actors"
    spark.range(1).write.json(f"{path}/_replay_2000-2010-1/through=2009")  # a run that stopped after 2009
    stamp = os.stat(f"{path}/current_year=2005").st_mtime_ns
    actors.actors_replay_from_year_job(spark, small_dir, warehouse, 2000, 2010)
    assert os.stat(f"{path}/current_year=2005").st_mtime_ns == stamp
    actors.actors_replay_from_year_job(spark, small_dir, warehouse, 2000, 2010)
    assert os.stat(f"{path}/current_year=2005").st_mtime_ns != stamp
    assert rows(actors.read_actors(spark, warehouse, [2010])) == rows(actors.snapshots(spark, small_dir, 2010, 2010).select(*actors.ACTORS.names))


def test_preview_shows_fact_rows(spark, small_dir):
    every = facts.fact_rows(spark, small_dir)
    preview = facts.fact_preview(spark, small_dir)
    assert preview.count() == min(100, every.count()) == preview.distinct().count()
    assert preview.exceptAll(every).count() == 0
