"""Sessions, conformed appearances and degrees of separation against plain computations."""

import collections

from pyspark.sql import functions as F

from dimfold.operators.graph import separation
from dimfold.operators.sessions import sessions
from dimfold.plans import actors, facts, web
from dimfold.sources.tables import read_table

from helpers import spark_rows


def test_a_pause_of_exactly_half_an_hour_stays_in_the_session(spark):
    times = ["2023-01-31 23:50:00", "2023-02-01 00:20:00", "2023-02-01 00:50:00.000001", "2023-02-01 00:50:00.000001"]
    hits = spark.createDataFrame([(1, t, u) for t, u in zip(times, ["/a", "/b", None, "/c"])], "user_id long, t string, url string")
    found = sessions(hits.withColumn("event_time", F.col("t").cast("timestamp_ntz"))).orderBy("session_start").collect()
    assert [(r.n_hits, r.first_url) for r in found] == [(2, "/a"), (2, "/c")]


def test_stored_sessions_equal_the_query_after_a_rerun(spark, odd_dir, warehouse):
    web.web_sessions_job(spark, odd_dir, warehouse)
    again = web.web_sessions_job(spark, odd_dir, warehouse)
    assert spark_rows(again) == spark_rows(web.web_sessions(spark, odd_dir))


def test_each_distinct_appearance_passes_or_is_quarantined(spark, odd_dir, warehouse):
    games = {r.game_id for r in read_table(spark, odd_dir, "games").collect()} - {None}
    teams = {r.abbreviation for r in read_table(spark, odd_dir, "teams").collect()} - {None}
    shared, expected, rejected = ["game_id", "player_id", "player_name", "team_abbreviation", "pts"], collections.Counter(), 0
    for source, table in (("league", "game_details"), ("open", "open_game_details")):
        for row in {tuple(r.asDict().items()) for r in read_table(spark, odd_dir, table).collect()}:
            r = dict(row)
            known = r["team_abbreviation"] in teams or (source == "open" and r["team_abbreviation"] is None)
            if known and (r["game_id"] in games) == (source == "league"):
                rest = frozenset((k, str(v)) for k, v in row if k not in shared and v is not None)
                expected[(source, *(r[c] for c in shared), rest)] += 1
            else:
                rejected += 1
    for _ in range(2):
        found = facts.player_appearances_conform_job(spark, odd_dir, warehouse).collect()
        assert collections.Counter((*r[:6], frozenset(r.properties.items())) for r in found) == expected
    assert spark.read.parquet(f"{warehouse}/player_appearances_quarantine").count() == rejected


def test_separation_is_the_shortest_way(spark, odd_dir):
    films, credits = collections.defaultdict(set), collections.defaultdict(set)
    for r in read_table(spark, odd_dir, "actor_films").where("actorid is not null").collect():
        credits[r.actorid] |= {r.filmid} - {None}
        films[r.filmid].add(r.actorid)
    distance = {min(credits): 0}
    queue = collections.deque(distance)
    while queue:
        actor = queue.popleft()
        for other in set().union(*(films[f] for f in credits[actor])) - set(distance):
            distance[other] = distance[actor] + 1
            queue.append(other)
    found = {r.actorid: r.distance for r in actors.actor_separation(spark, odd_dir).collect()}
    assert found == {a: distance.get(a) for a in credits}


def test_separation_along_a_chain(spark):
    chain = [(f"m{i}", g) for i in range(8) for g in (i, i + 1)] + [("x", 99), ("y", None)]
    found = {r.member: r.distance for r in separation(spark.createDataFrame(chain, "member string, `group` long")).collect()}
    assert found == {**{f"m{i}": i for i in range(8)}, "x": None, "y": None}
