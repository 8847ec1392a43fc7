"""Stored changes beside complete versions, folded batches, single-pass writes, and the whole build."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimfold.operators.quality import dedupe
from dimfold.plans import activity, build, facts
from dimfold.sources import storage
from dimfold.sources.tables import read_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_daily_changes_equal_the_rebuilt_month(spark, odd_dir, warehouse):
    days = [dt.date(2023, 1, d) for d in (1, 2, 3, 5, 4, 3, 6)]  # one late, one repeated, then folded
    for day in days:
        found = activity.metric_array_update_job(spark, odd_dir, warehouse, day, fold_after=4)
        assert found.agg(F.max(F.size("metric_array"))).first()[0] == day.day
    expected = rows(activity.metric_arrays(spark, odd_dir, "2023-01-06"))
    assert rows(activity.read_array_metrics(spark, warehouse)) == expected
    path = activity.array_metrics_slice(warehouse)
    assert not storage.changes(spark, path)  # the last run folded them
    assert rows(activity.read_array_metrics(spark, warehouse, version=storage.latest_version(spark, path) - 1)) == expected
    old = storage.superseded_folders(spark, warehouse)
    assert len(old) == len(days) and all("version=" in f for f in old)


def test_a_days_change_holds_that_day_only(spark, odd_dir, warehouse):
    activity.metric_array_backfill_job(spark, odd_dir, warehouse, end="2023-01-30")
    activity.metric_array_update_job(spark, odd_dir, warehouse, "2023-01-31")
    change = storage.changes(spark, activity.array_metrics_slice(warehouse))["31"]
    users = activity.month_hits(spark, odd_dir, "2023-01-31", "2023-01-31").select("user_id").distinct()
    assert spark.read.parquet(change).count() == users.count()


def test_folding_batches_changes_no_row(spark, warehouse):
    path, schema = f"{warehouse}/log", spark.createDataFrame([], "k long, v array<int>").schema
    for b in range(6):
        batch = spark.createDataFrame([(k, [b, k]) for k in range(b, 9, 2)] + [(None, None)], schema)
        storage.write_changelog_batch(batch, path, b)
        before = rows(storage.read_changelog(spark, path, schema, ["k"]))
        storage.fold_changelog(spark, path, schema, ["k"], after=2)
        assert rows(storage.read_changelog(spark, path, schema, ["k"])) == before
    assert len(before) == 10
    storage.write_changelog_batch(spark.createDataFrame([(1, [99])], schema), path, 5)  # a restarted stream repeats its last batch
    assert "[99]" in str(rows(storage.read_changelog(spark, path, schema, ["k"])))
    assert storage.superseded_folders(spark, path)


def test_a_refused_write_leaves_nothing_behind(spark, warehouse):
    def refuse(staged):
        raise ValueError("refused")

    with pytest.raises(ValueError):
        storage.write_version(spark.range(3), f"{warehouse}/t", 1, refuse)
    assert storage.list_children(spark, f"{warehouse}/t") == []


def test_a_load_splits_into_clean_and_rejected_rows(spark, odd_dir, warehouse):
    rejected = facts.game_details_quarantine_job(spark, odd_dir, warehouse, load_id="a")
    details, games = read_table(spark, odd_dir, "game_details"), read_table(spark, odd_dir, "games")
    good, bad = facts.fx.quarantine(details, games)
    assert rows(rejected) == rows(bad)
    clean = spark.read.parquet(f"{warehouse}/game_details_clean/load_id=a")
    assert rows(clean.select(*good.columns)) == rows(good)
    every = details.limit(0).withColumn("rejected", F.lit(True))
    storage.write_split_period(every, {True: f"{warehouse}/r", False: f"{warehouse}/c"}, "rejected", "day", 1)
    assert storage.stored_periods(spark, f"{warehouse}/r", "day") == storage.stored_periods(spark, f"{warehouse}/c", "day") == ["1"]


def test_one_given_row_of_each_key_stays(spark, odd_dir):
    found = facts.game_details_dedupe(spark, odd_dir)
    given = read_table(spark, odd_dir, "game_details")
    assert found.subtract(given.select(*found.columns)).count() == 0
    assert found.count() == found.select(*facts.fx.GRAIN).distinct().count() == given.select(*facts.fx.GRAIN).distinct().count()
    assert dedupe(given.limit(0), facts.fx.GRAIN).count() == 0


def test_written_files_are_sorted(spark, small_dir, warehouse):
    facts.fact_game_details_load_job(spark, small_dir, warehouse)
    files = glob.glob(f"{warehouse}/fct_game_details/dim_season=*/*.parquet")
    assert files
    for f in files:
        keys = pq.ParquetFile(f).read(columns=["dim_game_date", "dim_team_id", "dim_player_id"]).to_pylist()
        keys = [tuple(k.values()) for k in keys]
        assert keys == sorted(keys)


def test_the_weekly_rollup_reads_stored_bitmaps_only(spark, small_dir, warehouse):
    activity.activity_bitmap_job(spark, small_dir, warehouse)
    found = activity.weekly_rollup_from_store(spark, warehouse)
    assert rows(found) == rows(activity.activity_weekly_rollup(spark, small_dir))
    assert all("web_events" not in f for f in found.inputFiles())


def test_a_stopped_build_goes_on_and_a_rerun_replaces(spark, odd_dir, warehouse, monkeypatch):
    tables = list(build.TABLES)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(build, "TABLES", [*tables[:3], ("edges", stop, []), *tables[4:]])
    with pytest.raises(KeyboardInterrupt):
        build.warehouse_build_job(spark, odd_dir, warehouse)
    made = []
    monkeypatch.setattr(build, "TABLES", [(n, lambda *a, n=n, f=f: made.append(n) or f(*a), k) for n, f, k in tables])
    first = rows(build.warehouse_build_job(spark, odd_dir, warehouse))
    assert made == [n for n, *_ in tables[3:]] and len(first) == 7
    assert rows(build.warehouse_build_job(spark, odd_dir, warehouse)) == first
    repeats = {r.table_name: r.n_repeated_keys for r in build.warehouse_build_job(spark, odd_dir, warehouse).collect()}
    assert not any(n for t, n in repeats.items() if t != "fct_game_details")
    assert f"n_rows={actors_stored(spark, warehouse)}," in next(r for r in first if "'actors'" in r)


def actors_stored(spark, warehouse):
    return spark.read.parquet(f"{warehouse}/actors").count()
