"""Graph queries against plain-Python computations over the raw rows."""

import collections
import json
import os

import pyarrow.parquet as pq

from dimfold.plans import graph


def _rows(source, name):
    return pq.read_table(os.path.join(source, f"{name}.parquet")).to_pylist()


def _greatest(rows, fields):
    """The greatest row by ``fields`` in order, NULL lowest (the kept survivor)."""
    return max(rows, key=lambda r: tuple((r[f] is not None, r[f]) for f in fields))


def _props(df, key_cols):
    return {tuple(r[c] for c in key_cols): json.loads(r.properties) for r in df.collect()}


def test_vertices(spark, odd_dir):
    games = _rows(odd_dir, "games")
    expected = {(str(g["game_id"]), "game"): {
        "pts_home": g["pts_home"], "pts_away": g["pts_away"],
        "winning_team": g["home_team_id"] if g["home_team_wins"] == 1 else g["visitor_team_id"]} for g in games}
    assert _props(graph.graph_game_vertices(spark, odd_dir), ["identifier", "type"]) == expected

    details = _rows(odd_dir, "game_details")
    by_player = collections.defaultdict(list)
    for r in details:
        by_player[r["player_id"]].append(r)
    expected = {}
    for pid, rows in by_player.items():
        pts = [r["pts"] for r in rows if r["pts"] is not None]
        expected[(str(pid), "player")] = {
            "player_name": max(r["player_name"] for r in rows), "number_of_games": len(rows),
            "total_points": sum(pts) if pts else None, "teams": sorted({r["team_id"] for r in rows})}
    assert _props(graph.graph_player_vertices(spark, odd_dir), ["identifier", "type"]) == expected

    teams = _rows(odd_dir, "teams")
    by_team = collections.defaultdict(list)
    for r in teams:
        by_team[r["team_id"]].append(r)
    expected = {}
    for tid, rows in by_team.items():
        t = _greatest(rows, ["abbreviation", "nickname", "city", "arena", "yearfounded"])
        expected[(str(tid), "team")] = {"abbreviation": t["abbreviation"], "nickname": t["nickname"],
                                        "city": t["city"], "arena": t["arena"], "year_founded": t["yearfounded"]}
    assert _props(graph.graph_team_vertices(spark, odd_dir), ["identifier", "type"]) == expected


def _appearances(source):
    groups = collections.defaultdict(list)
    for r in _rows(source, "game_details"):
        groups[(r["game_id"], r["player_id"])].append(r)
    return [_greatest(rows, ["team_id", "team_abbreviation", "start_position", "pts"]) for rows in groups.values()]


def test_edges(spark, odd_dir):
    apps = _appearances(odd_dir)
    key = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]

    plays_in = {(str(a["player_id"]), "player", str(a["game_id"]), "game", "plays_in"): {
        "start_position": a["start_position"], "pts": a["pts"], "team_id": a["team_id"],
        "team_abbreviation": a["team_abbreviation"]} for a in apps}
    assert _props(graph.graph_plays_in_edges(spark, odd_dir), key) == plays_in

    on = collections.Counter((a["player_id"], a["team_id"]) for a in apps)
    plays_on = {(str(p), "player", str(t), "team", "plays_on"): {"num_games": n} for (p, t), n in on.items()}
    assert _props(graph.graph_plays_on_edges(spark, odd_dir), key) == plays_on

    by_game = collections.defaultdict(list)
    for a in apps:
        by_game[a["game_id"]].append(a)
    pairs = {}
    for members in by_game.values():
        for s in members:
            for o in members:
                if s["player_id"] <= o["player_id"]:
                    continue
                same = s["team_abbreviation"] is not None and s["team_abbreviation"] == o["team_abbreviation"]
                k = (str(s["player_id"]), "player", str(o["player_id"]), "player",
                     "shares_team" if same else "plays_against")
                acc = pairs.setdefault(k, {"num_games": 0, "subject_points": None, "object_points": None})
                acc["num_games"] += 1
                for side, row in (("subject_points", s), ("object_points", o)):
                    if row["pts"] is not None:
                        acc[side] = (acc[side] or 0) + row["pts"]
    assert _props(graph.graph_pair_edges(spark, odd_dir), key) == pairs


def test_property_map_round_trip(spark, odd_dir):
    maps = {(r.identifier, r.type): r.properties for r in graph.graph_properties_map(spark, odd_dir).collect()}
    for (ident, vtype), props in _props(graph.graph_vertices(spark, odd_dir), ["identifier", "type"]).items():
        expected = {k: (v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
                    for k, v in props.items() if v is not None}
        assert maps[(ident, vtype)] == expected
