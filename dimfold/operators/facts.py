"""The player-game fact table and the checks and reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.functions.columns import ABSENCE_MARKERS, has_marker, is_loadable_minutes, minutes_played
from dimfold.operators.quality import dedupe

GRAIN = ["game_id", "team_id", "player_id"]
DECLARED_KEY = ["dim_game_date", "dim_team_id", "dim_player_id"]

# Box-score measures and their fact-table names, in table order.
MEASURES = [
    ("fgm", "m_fgm"), ("fga", "m_fga"), ("fg3m", "m_fg3m"), ("fg3a", "m_fg3a"),
    ("ftm", "m_ftm"), ("fta", "m_fta"), ("oreb", "m_oreb"), ("dreb", "m_dreb"),
    ("reb", "m_reb"), ("ast", "m_ast"), ("stl", "m_stl"), ("blk", "m_blk"),
    ("TO", "m_turnovers"), ("pf", "m_pf"), ("pts", "m_pts"), ("plus_minus", "m_plus_minus"),
]
FACT_COLUMNS = [
    "dim_game_id", "dim_game_date", "dim_season", "dim_team_id", "dim_player_id", "dim_player_name",
    "dim_start_position", "dim_is_playing_at_home", "dim_did_not_play", "dim_did_not_dress",
    "dim_not_with_team", "m_minutes",
] + [m for _, m in MEASURES]

_DETAIL_COLUMNS = ["game_id", "team_id", "player_id", "player_name", "start_position", "comment", "min"] + [
    c for c, _ in MEASURES
]


def fact_rows(details: DataFrame, games: DataFrame, deduped: bool = False) -> DataFrame:
    """Box scores joined to their games, one row per (game, team, player).

    Details are deduplicated before the join (the aggregate shrinks repeats
    map-side), and only the four game columns the fact needs are read.
    Details of unknown games drop out in the inner join.  Pass
    ``deduped=True`` when the details are already one row per key (a stream
    deduplicated by key).
    """
    d = details.select(*_DETAIL_COLUMNS)
    if not deduped:
        d = dedupe(d, GRAIN)
    g = games.select("game_id", "game_date_est", "season", "home_team_id")
    j = d.join(g, "game_id", "inner")
    flags = [has_marker("comment", m).alias(f"dim_{name}") for name, m in ABSENCE_MARKERS.items()]
    return j.select(
        F.col("game_id").alias("dim_game_id"),
        F.col("game_date_est").alias("dim_game_date"),
        F.col("season").alias("dim_season"),
        F.col("team_id").alias("dim_team_id"),
        F.col("player_id").alias("dim_player_id"),
        F.col("player_name").alias("dim_player_name"),
        F.col("start_position").alias("dim_start_position"),
        (F.col("team_id") == F.col("home_team_id")).alias("dim_is_playing_at_home"),
        *flags,
        minutes_played("min").alias("m_minutes"),
        *[F.col(c).alias(m) for c, m in MEASURES],
    )


def flag_loadable(details: DataFrame, games: DataFrame) -> DataFrame:
    """Box scores with ``reasons``: the load checks that each row fails, an empty array if none.

    ``unknown_game``: the game is not in ``games`` (found with one left join
    against the distinct game ids).  ``bad_minutes``: a minutes text that is
    neither 'A' nor 'A:B[:...]' with unsigned integers.
    """
    ids = games.select("game_id", F.lit(True).alias("_known")).distinct()
    reasons = F.array(F.when(F.col("_known").isNull(), F.lit("unknown_game")), F.when(~is_loadable_minutes("min"), F.lit("bad_minutes")))
    return details.join(ids, "game_id", "left").select(*details.columns, F.array_compact(reasons).alias("reasons"))


def quarantine(details: DataFrame, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split box scores into (rows that pass, one row per failed check with its reason)."""
    flagged = flag_loadable(details, games)
    return flagged.where(F.size("reasons") == 0).select(*details.columns), failed_checks(flagged)


def failed_checks(flagged: DataFrame) -> DataFrame:
    return flagged.select("game_id", "team_id", "player_id", "min", F.explode("reasons").alias("reason"))


def player_season_totals(facts: DataFrame) -> DataFrame:
    played = ~(F.col("dim_did_not_play") | F.col("dim_did_not_dress") | F.col("dim_not_with_team"))
    agg = facts.groupBy("dim_player_id", "dim_season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(played).alias("games_played"),
        F.sum("m_pts").cast("long").alias("total_points"),
        F.sum(F.col("m_minutes").cast("double")).alias("total_minutes"),
    )
    return agg.withColumn(
        "points_per_game",
        F.when(F.col("games_played") > 0, F.col("total_points").cast("double") / F.col("games_played")),
    )


def points_reconciliation(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Games whose header score differs from the sum of their players' points."""
    sums = facts.groupBy(F.col("dim_game_id").alias("game_id")).agg(
        F.sum(F.when(F.col("dim_is_playing_at_home"), F.coalesce("m_pts", F.lit(0))).otherwise(0)).cast("long").alias("home_sum"),
        F.sum(F.when(~F.col("dim_is_playing_at_home"), F.coalesce("m_pts", F.lit(0))).otherwise(0)).cast("long").alias("away_sum"),
    )
    g = games.where(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull()).select("game_id", "pts_home", "pts_away")
    j = g.join(sums, "game_id", "left").select(
        "game_id", "pts_home", F.coalesce("home_sum", F.lit(0).cast("long")).alias("home_sum"),
        "pts_away", F.coalesce("away_sum", F.lit(0).cast("long")).alias("away_sum"),
    )
    return j.where((F.col("home_sum") != F.col("pts_home")) | (F.col("away_sum") != F.col("pts_away")))


def additivity_check(facts: DataFrame, period: str = "dim_season", dim: str = "dim_team_id",
                     entity: str = "dim_player_id") -> DataFrame:
    """Whether distinct entities per dimension value add up to distinct entities per period."""
    pairs = facts.select(period, dim, entity).distinct()
    return pairs.groupBy(period).agg(
        F.count(F.lit(1)).alias("team_sum"), F.count_distinct(entity).alias("total")
    ).withColumn("additive", F.col("team_sum") == F.col("total"))


def team_season_standings(games: DataFrame) -> DataFrame:
    """Wins and losses per team and season; each decided game counts for both teams."""
    decided = games.where(F.col("home_team_wins").isNotNull())
    sides = decided.select(
        "season",
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), (F.col("home_team_wins") == 1).alias("won")),
            F.struct(F.col("visitor_team_id").alias("team_id"), (F.col("home_team_wins") == 0).alias("won")),
        )),
    )
    return sides.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")
    ).withColumn("losses", F.col("games") - F.col("wins")).select("team_id", "season", "games", "wins", "losses")


def player_team_history(details: DataFrame, games: DataFrame) -> DataFrame:
    """Type-2 history of each player's team: one version per run of games for the same team.

    A player's games are ordered by date, then game and team id; a return to an
    earlier team starts a new version, a pause does not.  Repeated box-score rows
    collapse before the join.
    """
    played = details.select(*GRAIN).distinct().join(games.select("game_id", F.col("game_date_est").alias("day")), "game_id")
    w = Window.partitionBy("player_id").orderBy("day", "game_id", "team_id")
    moved = F.when(F.lag("team_id").over(w) == F.col("team_id"), 0).otherwise(1)
    numbered = played.withColumn("_moved", moved).withColumn("version", F.sum("_moved").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("player_id", F.col("version").cast("int").alias("version"), "team_id").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"))


APPEARANCE_SOURCES = ("league", "open")
_SHARED = ["game_id", "player_id", "player_name", "team_abbreviation", "pts"]


def conform_appearances(league: DataFrame, open_games: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """League and open-game box scores in one shape, with the checks that each row fails.

    Rows equal in all columns become one, with their number in ``n_rows``.  What
    only one source has goes into ``properties`` as text, nulls left out.  A league
    row must name a known game and team; an open row an unknown game, and a known team or none.
    """
    def shaped(rows, source):
        own = [c for c in rows.columns if c not in _SHARED]
        pairs = F.array(*(F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value")) for c in own)) if own else None
        properties = F.map_from_entries(F.filter(pairs, lambda p: p["value"].isNotNull())) if own else F.expr("cast(map() as map<string, string>)")
        return rows.groupBy(*rows.columns).agg(F.count("*").alias("n_rows")).select(
            F.lit(source).alias("source"), *_SHARED, properties.alias("properties"), "n_rows")

    known_games = games.select(F.col("game_id").alias("_game")).where("_game is not null").distinct()
    known_teams = teams.select(F.col("abbreviation").alias("_team")).where("_team is not null").distinct()
    rows = shaped(league, "league").unionByName(shaped(open_games, "open"))
    is_open, in_games, in_teams = F.col("source") == "open", F.col("_game").isNotNull(), F.col("_team").isNotNull()
    failed = F.array_compact(F.array(
        F.when(~is_open & ~in_games, "unknown_game"),
        F.when(is_open & in_games, "league_game"),
        F.when(~in_teams & ~(is_open & F.col("team_abbreviation").isNull()), "unknown_team"),
    ))
    return (
        rows.join(known_games, F.col("game_id") == F.col("_game"), "left")
        .join(known_teams, F.col("team_abbreviation") == F.col("_team"), "left")
        .withColumn("failed", failed).drop("_game", "_team")
    )


def appearance_report(rows: DataFrame) -> DataFrame:
    """Per source and failed check (null: all rows of the source): rows read, and distinct rows."""
    checks = F.concat(F.array(F.lit(None).cast("string")), "failed")
    return rows.select("source", "n_rows", F.explode(checks).alias("failed_check")).groupBy("source", "failed_check").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_distinct"))
