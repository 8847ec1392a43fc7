"""Physical-plan properties: no Python in the hot path, no Cartesian products,
filters pushed into the scan, and no shuffle added by array folds."""

import inspect

import pytest
from pyspark import StorageLevel

from dimfold.operators import graph as g
from dimfold.plans import activity, actors, facts, graph, web
from dimfold.sources import storage

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]
ITERATIVE = {"graph_teammate_components", "graph_player_rank"}


def _read_only_queries():
    out = []
    for module in (activity, actors, facts, graph, web):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in ITERATIVE:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"] and \
                    "warehouse" not in inspect.signature(fn).parameters:
                out.append((name, fn))
    return out


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", _read_only_queries(), ids=[n for n, _ in _read_only_queries()])
def test_no_python_or_cartesian(spark, small_dir, name, fn):
    plan = _plan(fn(spark, small_dir))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word} in plan"


def test_event_filters_reach_the_scan(spark, small_dir):
    plan = _plan(activity.activity_bitmap(spark, small_dir))
    assert "PushedFilters: [IsNotNull(user_id), GreaterThanOrEqual(event_time,2023-01-01)" in plan
    assert "ReadSchema: struct<user_id:bigint,event_time:string>" in plan


def test_month_reaches_the_scan_of_top_users(spark, small_dir):
    assert "GreaterThanOrEqual(event_time,2023-01-01)" in _plan(web.top_users_by_hits(spark, small_dir))


def test_period_read_prunes_partitions(spark, small_dir, warehouse):
    import datetime as dt
    from dimfold.sources import storage
    prev = dt.date(2023, 1, 30)
    storage.write_period(activity.datelists(spark, small_dir, prev), f"{warehouse}/users_cumulated", "date", prev)
    plan = _plan(activity.read_users_cumulated(spark, warehouse, [prev]))
    assert "PartitionFilters: [isnotnull(date" in plan


def test_bitmap_fold_adds_no_shuffle(spark, small_dir):
    lists = activity.datelists(spark, small_dir)
    bitmap = activity.activity_bitmap(spark, small_dir)
    assert _plan(bitmap).count("Exchange") == _plan(lists).count("Exchange") == 1


def test_snapshots_shuffle_credits_once(spark, small_dir):
    plan = _plan(actors.snapshots(spark, small_dir))
    assert plan.count("Exchange") == 1


def test_kept_pairs_are_checked_without_a_shuffle(spark, odd_dir):
    pairs = g.pair_totals(graph.appearances(spark, odd_dir)).persist(StorageLevel.DISK_ONLY)
    counted = pairs.groupBy("s_id", "o_id", "same_team").count()
    assert counted.count() == pairs.count()
    plan = _plan(counted)
    assert "Exchange" not in plan[:plan.index("InMemoryRelation")]
    pairs.unpersist()


def test_stored_edges_equal_the_view_after_a_rerun(spark, odd_dir, warehouse):
    graph.graph_edges_job(spark, odd_dir, warehouse)
    stored = graph.graph_edges_job(spark, odd_dir, warehouse)
    assert sorted(map(str, stored.collect())) == sorted(map(str, graph.graph_edges(spark, odd_dir).collect()))


def test_snapshots_are_written_where_they_are_made(spark, odd_dir, monkeypatch):
    written = []
    monkeypatch.setattr(storage, "write_periods", lambda df, *_, rebalance=True, **__: written.append((_plan(df), rebalance)))
    actors.write_snapshots(spark, odd_dir, "unused", 1970, 2021)
    activity.write_datelists(spark, odd_dir, "unused", activity.MONTH_START, activity.MONTH_END, [activity.MONTH_END])
    (films, films_moved), (days, days_moved) = written
    assert not films_moved and films.count("Exchange") == 1  # the credits, by actor
    assert not days_moved and "Exchange" not in days[:days.index("InMemoryRelation")]
