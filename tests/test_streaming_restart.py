"""Streams over several files and a restart: no row lost, none counted twice."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dimfold.plans import activity, facts
from dimfold.sources.tables import read_table
from dimfold.sources.web_events import valid_events
from dimfold.streaming import jobs as streams

from helpers import spark_rows


def _split(src_dir, dst_dir, name, parts):
    """Copy a table into ``parts`` files, newest rows first, so late rows arrive last."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def _publish(paths):
    for path, chunk in paths:
        pq.write_table(chunk, path)


def test_web_event_streams_restart(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="dimfold-src-")
    wh = tempfile.mkdtemp(prefix="dimfold-wh-")
    paths = _split(odd_dir, src, "web_events", 4)
    _publish(paths[:2])
    first = streams.users_cumulated_stream(spark, src, wh, max_files_per_trigger=1)
    assert spark_rows(first) == spark_rows(activity.datelists(spark, src))
    streams.metric_array_stream(spark, src, wh, max_files_per_trigger=1)
    _publish(paths[2:])
    lists = streams.users_cumulated_stream(spark, src, wh, max_files_per_trigger=1)
    assert spark_rows(lists) == spark_rows(activity.datelists(spark, odd_dir))
    arrays = streams.metric_array_stream(spark, src, wh, max_files_per_trigger=1)
    assert spark_rows(arrays) == spark_rows(activity.metric_arrays(spark, odd_dir))
    hits = streams.web_events_daily_hits_stream(spark, src, wh, max_files_per_trigger=1)
    ev = valid_events(read_table(spark, odd_dir, "web_events"))
    batch = ev.groupBy("event_day", F.lower("host").alias("host")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"))
    assert spark_rows(hits) == spark_rows(batch)
    again = streams.users_cumulated_stream(spark, src, wh, max_files_per_trigger=1)
    assert spark_rows(again) == spark_rows(lists)


def test_fact_stream_restart_keeps_keys_once(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="dimfold-src-")
    wh = tempfile.mkdtemp(prefix="dimfold-wh-")
    pq.write_table(pq.read_table(os.path.join(odd_dir, "games.parquet")), os.path.join(src, "games.parquet"))
    paths = _split(odd_dir, src, "game_details", 3)
    _publish(paths[:1])
    streams.fact_game_details_stream(spark, src, wh, max_files_per_trigger=1)
    _publish(paths[1:])
    out = streams.fact_game_details_stream(spark, src, wh, max_files_per_trigger=1)
    keys = ["dim_game_id", "dim_team_id", "dim_player_id"]
    assert out.count() == out.select(*keys).distinct().count()
    batch = facts.fact_rows(spark, odd_dir)
    assert spark_rows(out.select(*keys)) == spark_rows(batch.select(*keys))
