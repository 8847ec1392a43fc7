"""Laws over the real tables: incremental steps equal closed forms, reruns are
idempotent, streams equal batches, and algorithms match brute force."""

import collections
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimfold.plans import activity, actors, facts, graph, web
from dimfold.sources import storage
from dimfold.sources.tables import read_table
from dimfold.streaming import jobs as streams

from helpers import spark_rows

D31 = dt.date(2023, 1, 31)


def rows(df):
    return spark_rows(df)


def test_flatten_is_the_credit_multiset(spark, odd_dir):
    flat = actors.actors_history_flatten(spark, odd_dir)
    raw = read_table(spark, odd_dir, "actor_films").select("actorid", "film", "votes", "rating", "filmid")
    assert collections.Counter(rows(flat)) == collections.Counter(rows(raw))


def test_cumulative_year_equals_backfill(spark, odd_dir, warehouse):
    actors.actors_cumulative_backfill_job(spark, odd_dir, warehouse, 1970, 2020)
    step = actors.actors_cumulative_year_job(spark, odd_dir, warehouse, 2021)
    closed = actors.snapshots(spark, odd_dir, 2021, 2021)
    assert rows(step.select(*closed.columns)) == rows(closed)
    again = actors.actors_cumulative_year_job(spark, odd_dir, warehouse, 2021)
    assert rows(again.select(*closed.columns)) == rows(closed)


def test_backfill_resumes_and_row_counts(spark, small_dir, warehouse):
    actors.actors_cumulative_backfill_job(spark, small_dir, warehouse, 1970, 1990)
    full = actors.actors_cumulative_backfill_job(spark, small_dir, warehouse, 1970, 2021)
    per_actor = {r.actorid: r.n for r in full.groupBy("actorid").agg(F.count(F.lit(1)).alias("n")).collect()}
    first = {r.actorid: r.f for r in read_table(spark, small_dir, "actor_films").groupBy("actorid")
             .agg(F.min("year").alias("f")).collect()}
    assert per_actor == {a: 2022 - max(f, 1970) for a, f in first.items()}


def test_replay_equals_backfill(spark, small_dir, warehouse):
    actors.actors_cumulative_backfill_job(spark, small_dir, warehouse, 1999, 1999)
    replayed = actors.actors_replay_from_year_job(spark, small_dir, warehouse, 2000, 2021, run_id="t1")
    closed = actors.snapshots(spark, small_dir, 2000, 2021)
    assert rows(replayed.select(*closed.columns)) == rows(closed)


def test_scd2_incremental_equals_backfill(spark, odd_dir, warehouse):
    actors.actors_scd2_backfill_job(spark, odd_dir, warehouse, 2020)
    inc = actors.actors_scd2_incremental_job(spark, odd_dir, warehouse, 2021)
    full = actors.actors_scd2(spark, odd_dir, 2021)
    assert rows(inc.select(*full.columns)) == rows(full)


def test_yearly_run_equals_backfill(spark, small_dir, warehouse):
    actors.actors_cumulative_backfill_job(spark, small_dir, warehouse, 2020, 2020)
    actors.actors_scd2_backfill_job(spark, small_dir, warehouse, 2020)
    out = actors.actors_yearly_run(spark, small_dir, warehouse, 2021)
    full = actors.actors_scd2(spark, small_dir, 2021)
    assert rows(out.select(*full.columns)) == rows(full)


def test_scd2_ranges_cover_and_do_not_overlap(spark, odd_dir):
    hist = actors.actors_scd2(spark, odd_dir).collect()
    by = collections.defaultdict(list)
    for r in hist:
        by[r.actorid].append((r.start_year, r.end_year))
    for spans in by.values():
        spans.sort()
        assert spans[-1][1] == 2021
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert e1 + 1 == s2


def test_point_in_time_one_row_per_credit(spark, odd_dir):
    pit = actors.actors_scd2_point_in_time(spark, odd_dir)
    assert pit.count() == read_table(spark, odd_dir, "actor_films").count()
    assert pit.where("NOT (year BETWEEN start_year AND end_year) OR start_year IS NULL OR NOT is_active").count() == 0


def test_datelist_day_job_and_backfill(spark, odd_dir, warehouse):
    activity.users_cumulated_backfill_job(spark, odd_dir, warehouse, dt.date(2023, 1, 1), dt.date(2023, 1, 10))
    allb = activity.users_cumulated_backfill_job(spark, odd_dir, warehouse, dt.date(2023, 1, 1), dt.date(2023, 1, 30))
    for d in (dt.date(2023, 1, 1), dt.date(2023, 1, 17), dt.date(2023, 1, 30)):
        assert rows(allb.where(F.col("date") == d)) == rows(activity.datelists(spark, odd_dir, d))
    day = activity.users_cumulated_day_job(spark, odd_dir, warehouse, D31)
    expected = rows(activity.datelists(spark, odd_dir, D31))
    assert rows(day.select("user_id", "dates_active", "date")) == expected
    again = activity.users_cumulated_day_job(spark, odd_dir, warehouse, D31)
    assert rows(again.select("user_id", "dates_active", "date")) == expected


def test_metric_array_update_and_rerun(spark, odd_dir, warehouse):
    activity.metric_array_backfill_job(spark, odd_dir, warehouse, dt.date(2023, 1, 1), dt.date(2023, 1, 30))
    out = activity.metric_array_update_job(spark, odd_dir, warehouse, D31)
    expected = rows(activity.metric_arrays(spark, odd_dir, D31))
    assert rows(out) == expected
    assert rows(activity.metric_array_update_job(spark, odd_dir, warehouse, D31)) == expected
    assert len(storage.committed_versions(spark, activity.array_metrics_slice(warehouse))) == 3


def test_daily_run_equals_bitmap(spark, odd_dir, warehouse):
    prev = D31 - dt.timedelta(days=1)
    storage.write_period(activity.datelists(spark, odd_dir, prev), f"{warehouse}/users_cumulated", "date", prev)
    activity.metric_array_backfill_job(spark, odd_dir, warehouse, dt.date(2023, 1, 1), prev)
    out = activity.daily_activity_run(spark, odd_dir, warehouse, D31)
    assert rows(out) == rows(activity.activity_bitmap(spark, odd_dir))


def test_bitmap_popcount_equals_active_days(spark, odd_dir):
    bm = activity.activity_bitmap(spark, odd_dir).select("user_id", F.bit_count("datelist_int").alias("pc"))
    lists = activity.datelists(spark, odd_dir).select("user_id", F.size("dates_active").alias("n"))
    assert bm.join(lists, "user_id").where("pc <> n").count() == 0


def test_streams_equal_batches(spark, odd_dir, warehouse):
    assert rows(streams.users_cumulated_stream(spark, odd_dir, warehouse)) == rows(activity.datelists(spark, odd_dir))
    assert rows(streams.metric_array_stream(spark, odd_dir, warehouse)) == rows(activity.metric_arrays(spark, odd_dir))
    hits = streams.web_events_daily_hits_stream(spark, odd_dir, warehouse)
    ev = web.valid_events(read_table(spark, odd_dir, "web_events"))
    batch = ev.groupBy("event_day", F.lower("host").alias("host")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"))
    assert rows(hits) == rows(batch)
    # a restart with nothing new changes nothing
    assert rows(streams.users_cumulated_stream(spark, odd_dir, warehouse)) == rows(activity.datelists(spark, odd_dir))


def test_fact_stream_matches_load_on_keys(spark, odd_dir, warehouse):
    stream = streams.fact_game_details_stream(spark, odd_dir, warehouse)
    batch = facts.fact_rows(spark, odd_dir)
    keys = ["dim_game_id", "dim_team_id", "dim_player_id"]
    assert rows(stream.select(*keys)) == rows(batch.select(*keys))
    fixed = keys + ["dim_game_date", "dim_season", "dim_is_playing_at_home"]
    assert rows(stream.select(*fixed)) == rows(batch.select(*fixed))


def test_fact_load_job(spark, odd_dir, warehouse):
    first = rows(facts.fact_game_details_load_job(spark, odd_dir, warehouse))
    assert first == rows(facts.fact_rows(spark, odd_dir))
    assert rows(facts.fact_game_details_load_job(spark, odd_dir, warehouse)) == first


def test_pair_edges_total_pairs(spark, odd_dir):
    apps = graph.appearances(spark, odd_dir)
    k = apps.groupBy("game_id").count().collect()
    total = sum(r["count"] * (r["count"] - 1) // 2 for r in k)
    got = graph.graph_pair_edges(spark, odd_dir).select(
        F.sum(F.get_json_object("properties", "$.num_games").cast("long"))).first()[0]
    assert got == total


def test_edge_and_vertex_jobs(spark, odd_dir, warehouse):
    assert graph.graph_vertices_job(spark, odd_dir, warehouse).count() == graph.graph_vertices(spark, odd_dir).count()
    e = graph.graph_edges_job(spark, odd_dir, warehouse)
    assert e.count() == e.select(*["subject_identifier", "subject_type", "object_identifier", "object_type",
                                   "edge_type"]).distinct().count()


def test_properties_map(spark, small_dir):
    m = {(r.identifier, r.type): r.properties for r in graph.graph_properties_map(spark, small_dir).collect()}
    some_player = next(v for (i, t), v in m.items() if t == "player")
    assert some_player["teams"].startswith("[") and "number_of_games" in some_player
    assert all(v is not None for props in m.values() for v in props.values())


def _edges(spark, src, edge_type):
    players, edges = graph._pair_graph(spark, src, edge_type)
    return [r.id for r in players.collect()], [(r.src, r.dst, r.weight) for r in edges.collect()]


def test_components_match_union_find(spark, small_dir):
    nodes, edges = _edges(spark, small_dir, "shares_team")
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    members = collections.defaultdict(list)
    for n, c in comp.items():
        members[c].append(n)
    expected = {n: (min(members[c]), len(members[c])) for n, c in comp.items()}
    got = {r.player_id: (r.component_id, r.component_size)
           for r in graph.graph_teammate_components(spark, small_dir).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, small_dir):
    nodes, edges = _edges(spark, small_dir, "plays_against")
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = r[out == 0].sum()
        contrib = (r / np.where(out == 0, 1, out)) @ w
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    got = {row.player_id: row.rank for row in graph.graph_player_rank(spark, small_dir).collect()}
    assert abs(sum(got.values()) - 1) < 1e-6
    for node, i in idx.items():
        assert got[node] == pytest.approx(r[i], rel=1e-3)


def test_approx_distinct_within_five_percent(spark, odd_dir):
    approx = {r.event_day: r.approx_users for r in web.approx_daily_distinct_users(spark, odd_dir).collect()}
    ev = web.valid_events(read_table(spark, odd_dir, "web_events").where("user_id IS NOT NULL"))
    exact = {r.event_day: r.n for r in ev.groupBy("event_day").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_quantile_ranks(spark, odd_dir):
    q = {r.event_day: r for r in web.approx_hits_per_user_quantiles(spark, odd_dir).collect()}
    ev = web.valid_events(read_table(spark, odd_dir, "web_events").where("user_id IS NOT NULL"))
    per = collections.defaultdict(list)
    for r in ev.groupBy("event_day", "user_id").count().collect():
        per[r.event_day].append(r["count"])
    for d, vals in per.items():
        vals.sort()
        n = len(vals)
        assert q[d].n_users == n
        for p, v in ((0.5, q[d].p50), (0.9, q[d].p90), (0.99, q[d].p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_web_ingest(spark, odd_dir, warehouse):
    out = web.web_events_ingest_job(spark, odd_dir, warehouse)
    raw = read_table(spark, odd_dir, "web_events")
    assert out.count() == web.valid_events(raw).count()
    assert out.where("host <> lower(host)").count() == 0
    assert dict(out.dtypes)["event_time"] == "timestamp_ntz"
    q = spark.read.parquet(f"{warehouse}/web_events_quarantine")
    assert q.count() + out.count() == raw.count()


def test_quarantine_job_on_odd_rows(spark, odd_dir, warehouse):
    bad = facts.game_details_quarantine_job(spark, odd_dir, warehouse)
    reasons = {r.reason for r in bad.collect()}
    assert reasons <= {"unknown_game", "bad_minutes"}
    mins = {r["min"] for r in bad.where("reason = 'bad_minutes'").collect()}
    assert mins and all(m.strip() == "" or not m.strip()[0].isdigit() or ":" in m for m in mins)


def test_pair_edges_split_equals_unsplit(spark, odd_dir):
    from dimfold.operators import graph as g
    apps = graph.appearances(spark, odd_dir)
    plain = g.pair_edges(apps, max_group_rows=None)
    split = g.pair_edges(apps, max_group_rows=3)
    assert spark_rows(split, json_columns=("properties",)) == spark_rows(plain, json_columns=("properties",))


def test_graph_algorithms_with_hub_split(spark, small_dir):
    from dimfold.operators import graph as g
    players, edges = graph._pair_graph(spark, small_dir, "shares_team")
    plain = rows(g.connected_components(spark, players, edges))
    split = rows(g.connected_components(spark, players, edges, hub_degree=1))
    assert split == plain
    players, edges = graph._pair_graph(spark, small_dir, "plays_against")
    e = g.undirected(edges, weight="weight")
    a = {r.id: r.rank for r in g.pagerank(spark, players, e).collect()}
    b = {r.id: r.rank for r in g.pagerank(spark, players, e, hub_degree=1).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k] == pytest.approx(a[k], rel=1e-4)


def test_replay_in_chunks_resumes(spark, small_dir, warehouse):
    actors.actors_cumulative_backfill_job(spark, small_dir, warehouse, 1999, 1999)
    # a first run that stops after 2000-2004 is stood in by replaying only that far
    actors.actors_replay_from_year_job(spark, small_dir, warehouse, 2000, 2004, run_id="r", chunk_years=5)
    out = actors.actors_replay_from_year_job(spark, small_dir, warehouse, 2000, 2021, run_id="r", chunk_years=5)
    assert storage.stored_periods(spark, f"{warehouse}/actors/_replay_r", "through") == ["2004", "2009", "2014", "2019", "2021"]
    closed = actors.snapshots(spark, small_dir, 2000, 2021)
    assert rows(out.select(*closed.columns)) == rows(closed)
