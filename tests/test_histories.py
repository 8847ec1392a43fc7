"""Trimmed snapshots, open games and the replay of daily jobs against plain computations."""

import collections
import itertools
import json

from dimfold.plans import activity, actors, graph
from dimfold.sources import storage
from dimfold.sources.tables import read_table


def test_snapshots_keep_only_recent_films(spark, odd_dir, warehouse):
    actors.actors_recent_films_job(spark, odd_dir, warehouse, 1990, 2021)
    rerun = actors.actors_recent_films_job(spark, odd_dir, warehouse, 2000, 2005)
    assert rerun.select("current_year").distinct().count() == 6
    kept = actors.actors_recent_films_job(spark, odd_dir, warehouse, 1990, 2021)
    credits = read_table(spark, odd_dir, "actor_films").collect()
    films = collections.defaultdict(list)
    for c in credits:
        films[c.actorid].append((c.year, c.filmid))
    whole = {(r.actorid, r.current_year): r for r in actors.snapshots(spark, odd_dir, 1990, 2021).collect()}
    rows = kept.collect()
    assert {(r.actorid, r.current_year) for r in rows} == set(whole) and len(rows) == len(whole)
    for r in rows:
        full = whole[r.actorid, r.current_year]
        assert (r.actor, r.quality_class, r.is_active) == (full.actor, full.quality_class, full.is_active)
        expected = sorted(f for f in films[r.actorid] if r.current_year - 10 < f[0] <= r.current_year)
        assert [f.filmid for f in r.films] == [f[1] for f in expected]


def test_open_games_pair_every_two_players(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/open_game_details.parquet").select("game_id", "player_id").distinct().collect()
    games = collections.defaultdict(set)
    for r in rows:
        games[r.game_id].add(r.player_id)
    expected = collections.Counter(
        (str(max(p)), str(min(p))) for players in games.values() for p in itertools.combinations(players, 2))
    found = collections.Counter()
    for r in graph.open_game_pair_edges(spark, odd_dir, max_group_rows=16).collect():
        properties = json.loads(r.properties)
        assert set(properties) == {"num_games", "subject_points", "object_points"}
        found[r.subject_identifier, r.object_identifier] += properties["num_games"]
    assert found == expected


def test_replay_resumes_and_crosses_month_ends(spark, odd_dir, warehouse):
    first = activity.daily_activity_replay_job(spark, odd_dir, warehouse, "2022-12-30", "2023-01-01")
    assert {str(r.month_start) for r in first.collect()} == {"2022-12-01", "2023-01-01"}
    rows = activity.daily_activity_replay_job(spark, odd_dir, warehouse, "2022-12-30", "2023-01-03").collect()
    days = storage.stored_periods(spark, f"{warehouse}/{activity.USERS_CUMULATED_TABLE}", "date")
    assert days == ["2022-12-30", "2022-12-31", "2023-01-01", "2023-01-02", "2023-01-03"]
    hits = activity.month_hits(spark, odd_dir, "2022-12-30", "2023-01-03").groupBy("user_id", "day").count().collect()
    expected = {(h.user_id, h.day): h["count"] for h in hits}
    found = {(r.user_id, r.month_start.replace(day=i + 1)): n for r in rows for i, n in enumerate(r.metric_array) if n}
    assert found == expected
    assert {len(r.metric_array) for r in rows} == {3, 31}


def test_a_replay_reads_the_log_once(spark, odd_dir, warehouse, monkeypatch):
    reads = []
    monkeypatch.setattr(activity, "read_table", lambda *a: reads.append(a[2]) or read_table(*a))
    activity.daily_activity_replay_job(spark, odd_dir, warehouse, "2022-12-31", "2023-01-02")
    assert reads == ["web_events"]
    assert not storage.list_children(spark, f"{warehouse}/daily_hits")
