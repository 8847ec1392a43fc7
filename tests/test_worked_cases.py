"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt

import pytest
from decimal import Decimal


from dimfold.operators import activity as act
from dimfold.operators import facts as fx
from dimfold.operators import graph as g
from dimfold.operators import metric_arrays as ma
from dimfold.sources.tables import ACTOR_FILMS, GAME_DETAILS, GAMES, TEAMS

D = dt.date


def credits_df(spark, rows):
    full = [(f"name-{a}", a, f"film-{fid}", y, 10, None if r is None else Decimal(str(r)), fid) for a, y, fid, r in rows]
    return spark.createDataFrame(full, ACTOR_FILMS)


CASE_A = [("a1", 2019, 1, 8.5), ("a1", 2019, 2, 7.5), ("a1", 2021, 3, 9.0), ("a2", 2020, 4, 6.0),
          ("a2", 2021, 5, None), ("a3", 2022, 6, 6.1), ("a4", 2021, 7, 7.1), ("a4", 2022, 8, 7.9)]

EXPECTED_A = {
    ("a1", 2019): ([1, 2], "good", True), ("a1", 2020): ([1, 2], "good", False),
    ("a1", 2021): ([1, 2, 3], "star", True), ("a1", 2022): ([1, 2, 3], "star", False),
    ("a2", 2020): ([4], "bad", True), ("a2", 2021): ([4, 5], "bad", True), ("a2", 2022): ([4, 5], "bad", False),
    ("a3", 2022): ([6], "average", True),
    ("a4", 2021): ([7], "good", True), ("a4", 2022): ([7, 8], "good", True),
}


def _snap_dict(df):
    return {
        (r.actorid, r.current_year): ([f.filmid for f in r.films], r.quality_class, r.is_active)
        for r in df.collect()
    }


def _versions(df):
    return sorted((r.actorid, r.quality_class, r.is_active, r.start_year, r.end_year) for r in df.collect())


EXPECTED_B = sorted([
    ("a1", "good", True, 2019, 2019), ("a1", "good", False, 2020, 2020), ("a1", "star", True, 2021, 2021),
    ("a1", "star", False, 2022, 2022), ("a2", "bad", True, 2020, 2021), ("a2", "bad", False, 2022, 2022),
    ("a3", "average", True, 2022, 2022), ("a4", "good", True, 2021, 2022),
])


def _games(spark):
    return spark.createDataFrame(
        [(1, D(2023, 1, 1), 2022, 10, 20, 100, 90, 1), (2, D(2023, 1, 2), 2022, 20, 10, 80, 99, 0)], GAMES
    )


def _details(spark):
    def row(game, player, team, pts, mn, comment):
        vals = [game, team, f"T{team}", None, player, f"p{player}", None, None, comment, mn] + [None] * 16
        vals[10 + 14] = pts
        return tuple(vals)

    rows = [
        row(1, 1, 10, 20, "30:30", None), row(1, 1, 10, 20, "30:30", None), row(1, 2, 10, 10, "12", None),
        row(1, 3, 20, None, None, "DNP - rest"), row(2, 1, 10, 5, "10:15", None), row(2, 2, 20, 7, "8:45", None),
    ]
    return spark.createDataFrame(rows, GAME_DETAILS)


def test_case_c_graph(spark):
    details = _details(spark)
    pv = {r.identifier: r.properties for r in g.player_vertices(details).collect()}
    import json
    p1, p2, p3 = (json.loads(pv[k]) for k in ("1", "2", "3"))
    assert (p1["number_of_games"], p1["total_points"], p1["teams"]) == (3, 45, [10])
    assert (p2["number_of_games"], p2["total_points"], p2["teams"]) == (2, 17, [10, 20])
    assert (p3["number_of_games"], p3["total_points"], p3["teams"]) == (1, None, [20])
    apps = g.appearances(details)
    edges = {(r.subject_identifier, r.object_identifier, r.edge_type): json.loads(r.properties)
             for r in g.pair_edges(apps).collect()}
    assert set(edges) == {("2", "1", "shares_team"), ("2", "1", "plays_against"), ("3", "1", "plays_against"),
                          ("3", "2", "plays_against")}
    assert edges[("2", "1", "shares_team")] == {"num_games": 1, "subject_points": 10, "object_points": 20}
    assert edges[("2", "1", "plays_against")] == {"num_games": 1, "subject_points": 7, "object_points": 5}
    assert edges[("3", "1", "plays_against")]["subject_points"] is None
    assert g.plays_in_edges(apps).count() == 5
    top = g.top_by_edge_property(g.player_vertices(details), g.plays_in_edges(apps), "player", "plays_in",
                                 "player_name", "pts").collect()
    assert [(r["rank"], r.player_name, r.max_pts) for r in top] == [(1, "p3", None), (2, "p1", 20), (3, "p2", 10)]
    gv = {r.identifier: json.loads(r.properties)["winning_team"] for r in g.game_vertices(_games(spark)).collect()}
    assert gv == {"1": 10, "2": 10}


def test_case_c_fact(spark):
    rows = fx.fact_rows(_details(spark), _games(spark)).orderBy("dim_game_id", "dim_player_id").collect()
    assert [r.m_minutes for r in rows] == [30.5, 12.0, None, 10.25, 8.75]
    assert [r.dim_is_playing_at_home for r in rows] == [True, True, False, False, True]
    assert [r.dim_did_not_play for r in rows] == [False, False, True, False, False]


def test_minutes_parsing(spark):
    texts = ["30:30", "12", " 9:30", "12:07:00", "", "--", "0:00", None, "7:xx", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    from dimfold.functions.columns import is_loadable_minutes, minutes_played
    got = [(r[0], r[1]) for r in df.select(minutes_played("m"), is_loadable_minutes("m")).collect()]
    expected = [30.5, 12.0, 9.5, 12 + 7 / 60, None, None, 0.0, None, None, None]
    assert [x for x, _ in got] == [None if e is None else pytest.approx(e, rel=1e-6) for e in expected]
    assert [ok for _, ok in got] == [True, True, True, True, False, False, True, True, False, False]


def test_quarantine_reasons(spark):
    details = _details(spark).union(
        spark.createDataFrame([tuple([99, 10, "T10", None, 5, "p5", None, None, None, "--"] + [None] * 16)], GAME_DETAILS)
    )
    good, bad = fx.quarantine(details, _games(spark))
    assert sorted(r.reason for r in bad.collect()) == ["bad_minutes", "unknown_game"]
    assert good.count() == 6


def test_case_d_bitmaps(spark):
    lists = spark.createDataFrame(
        [("u1", [D(2023, 1, 30)]), ("u2", [D(2023, 1, 29)]), ("u3", [D(2023, 1, 23)]),
         ("u4", [D(2023, 1, 30), D(2023, 1, 1)])],
        "user_id string, dates_active array<date>",
    )
    a = D(2023, 1, 30)
    default = {r.user_id: (r.datelist_int, r.monthly_active, r.weekly_active, r.daily_active)
               for r in act.activity_bitmap(lists, a).collect()}
    assert default == {"u1": (0x80000000, True, True, True), "u2": (0x40000000, True, True, False),
                       "u3": (0x01000000, True, False, False), "u4": (0x80000004, True, True, True)}
    lag = {r.user_id: (r.datelist_int, r.monthly_active, r.weekly_active, r.daily_active)
           for r in act.activity_bitmap(lists, a, lag_days=1, since=D(2023, 1, 1)).collect()}
    assert lag == {"u1": (0, False, False, False), "u2": (0x80000000, True, True, True),
                   "u3": (0x02000000, True, True, False), "u4": (0x00000008, True, False, False)}
    bits = act.activity_bitmap(lists, a).where("user_id = 'u4'").first().bits
    assert bits == "10000000000000000000000000000100"


def test_datelists_advance(spark):
    prev = spark.createDataFrame([("1", [D(2023, 1, 1)], D(2023, 1, 1)), ("2", [D(2023, 1, 1)], D(2023, 1, 1))],
                                 "user_id string, dates_active array<date>, date date")
    today = spark.createDataFrame([(1,), (3,)], "user_id long")
    out = {r.user_id: r.dates_active for r in act.advance_datelists(prev, today, D(2023, 1, 2)).collect()}
    assert out == {"1": [D(2023, 1, 2), D(2023, 1, 1)], "2": [D(2023, 1, 1)], "3": [D(2023, 1, 2)]}


def test_case_e_metric_arrays(spark):
    hits = spark.createDataFrame(
        [(1, D(2023, 1, 1)), (1, D(2023, 1, 1)), (1, D(2023, 1, 3)), (2, D(2023, 1, 2)), (2, D(2023, 1, 2)),
         (2, D(2023, 1, 2))], "user_id long, day date")
    ms = D(2023, 1, 1)
    schema = "user_id long, month_start date, metric_name string, metric_array array<int>"
    for pad, expected, totals in [(True, {1: [2, 0, 1], 2: [0, 3, 0]}, [2, 3, 1]),
                                  (False, {1: [2, 0, 1], 2: [3, 0]}, [5, 0, 1])]:
        state = spark.createDataFrame([], schema)
        for day in (1, 2, 3):
            counts = ma.day_counts(hits, D(2023, 1, day))
            state = spark.createDataFrame(
                ma.advance_metric_arrays(state, counts, ms, D(2023, 1, day), "site_hits", pad_late=pad).collect(), schema)
        assert {r.user_id: r.metric_array for r in state.collect()} == expected
        roll = ma.rollup_metric_arrays(state, n_slots=3).orderBy("day").collect()
        assert [r.total for r in roll] == totals
        if pad:
            again = ma.advance_metric_arrays(state, ma.day_counts(hits, D(2023, 1, 3)), ms, D(2023, 1, 3), "site_hits")
            assert {r.user_id: r.metric_array for r in again.collect()} == expected
            dense = ma.metric_arrays(hits, ms, D(2023, 1, 3), "site_hits")
            assert {r.user_id: r.metric_array for r in dense.collect()} == expected


def test_rollup_null_slot(spark):
    state = spark.createDataFrame([(1, D(2023, 1, 1), "m", [4])],
                                  "user_id long, month_start date, metric_name string, metric_array array<int>")
    assert [r.total for r in ma.rollup_metric_arrays(state, n_slots=3).orderBy("day").collect()] == [4, None, None]
    assert [r.total for r in ma.rollup_metric_arrays(state).collect()] == [4]


def test_streaks_and_counts(spark):
    sets = spark.createDataFrame(
        [(1, [D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 5), D(2023, 1, 6)]), (2, [D(2023, 1, 3)])],
        "user_id long, days array<date>")
    st = {r.user_id: (r.longest_streak, r.streak_start, r.active_days) for r in act.longest_streak(sets).collect()}
    assert st == {1: (2, D(2023, 1, 1), 4), 2: (1, D(2023, 1, 3), 1)}
    counts = {r.day: (r.dau, r.wau, r.mau) for r in act.active_counts(sets, D(2023, 1, 1), D(2023, 1, 8)).collect()}
    assert counts[D(2023, 1, 3)] == (1, 2, 2)
    assert counts[D(2023, 1, 4)] == (0, 2, 2)
    assert counts[D(2023, 1, 8)] == (0, 2, 2)


def test_team_vertices_dedupe(spark):
    teams = spark.createDataFrame(
        [(10, "A", "n", "c", "arena1", 1950), (10, "A", "n", "c", "arena2 ", None), (20, "B", "m", "d", "x", 1960)], TEAMS)
    v = g.team_vertices(teams).collect()
    assert sorted(r.identifier for r in v) == ["10", "20"]


def test_check_keys_and_domain(spark):
    from dimfold.operators.quality import DataQualityError, check_domain, check_keys
    ok = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    check_keys(ok, ["k"], "t")
    check_domain(ok, "v", ["a", "b"], "t")
    with pytest.raises(DataQualityError):
        check_keys(spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string"), ["k"], "t")
    with pytest.raises(DataQualityError):
        check_keys(spark.createDataFrame([(None, "a")], "k long, v string"), ["k"], "t")
    with pytest.raises(DataQualityError):
        check_domain(ok, "v", ["a"], "t")


def test_active_counts_methods_agree(spark, odd_dir):
    from dimfold.plans import activity as plans
    sets = plans.day_sets(spark, odd_dir)
    a = act.active_counts(sets, D(2023, 1, 1), D(2023, 1, 31), method="mask")
    b = act.active_counts(sets, D(2023, 1, 1), D(2023, 1, 31), method="intervals")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))
    long_range = act.active_counts(plans.day_sets(spark, odd_dir, D(2022, 11, 1), D(2023, 1, 31)),
                                   D(2022, 11, 1), D(2023, 1, 31))
    assert long_range.count() == 92


def test_join_by_group_size_matches_plain_join(spark):
    from pyspark.sql import functions as F
    members = spark.createDataFrame([(i, 1 if i < 90 else i) for i in range(100)], "id long, label long")
    groups = members.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    plain = sorted(map(tuple, members.join(groups, "label").select("id", "label", "n").collect()))
    for cap in (1, 5, 1000):
        split = g.join_by_group_size(members, groups, "label", "n", max_broadcast_groups=cap)
        assert sorted(map(tuple, split.select("id", "label", "n").collect())) == plain


def test_cli_runs_a_query_and_a_job(spark, small_dir, warehouse, tmp_path):
    from dimfold import cli
    out = str(tmp_path / "bitmap")
    cli.main(["activity_bitmap", "--source", small_dir, "--output", out, "--as-of", "2023-01-31"])
    from dimfold.plans import activity as plans
    assert spark.read.parquet(out).count() == plans.activity_bitmap(spark, small_dir).count()
    cli.main(["actors_scd2_backfill_job", "--source", small_dir, "--warehouse", warehouse, "--as-of", "2021"])
    assert spark.read.parquet(f"{warehouse}/actors_history_scd").count() > 0


def test_event_time_forms(spark):
    from dimfold.functions.columns import event_day, event_timestamp, is_typed_event_time, is_valid_event_time
    # made-up timestamps covering each form, including an impossible time of day
    texts = ["2023-01-05 10:11:12.123456", "2023-01-05 10:11:12", "2023-01-05T10:11:12", "2023-1-5 10:11:12",
             "2023-02-30 10:11:12", "2023-01-05 25:61:61", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(is_valid_event_time("t"), is_typed_event_time("t"), event_day("t"), event_timestamp("t")).collect()
    assert [r[0] for r in got] == [True, True, False, False, False, True, False, False]
    assert [r[1] for r in got] == [True, True, False, False, False, False, False, False]
    assert got[5][2] == D(2023, 1, 5) and got[5][3] is None
