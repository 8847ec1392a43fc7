"""The player-game fact table (box scores joined to games) and the checks and
reports a data team runs around it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.functions.columns import START_POSITIONS
from dimfold.operators import facts as fx
from dimfold.operators.quality import check_domain, dedupe, enum_violations, key_violations, repeated_key_report
from dimfold.sources import storage
from dimfold.sources.tables import read_table

FACT_TABLE = "fct_game_details"
DETAILS_PER_PARTITION = 1_000_000


def _inputs(spark: SparkSession, source_dir: str):
    return read_table(spark, source_dir, "game_details"), read_table(spark, source_dir, "games")


def fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact rows: one per (game, team, player) of a known game."""
    return fx.fact_rows(*_inputs(spark, source_dir))


def game_details_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole box-score row per (game, team, player)."""
    d = read_table(spark, source_dir, "game_details")
    return dedupe(d.select("game_id", "team_id", "player_id", "player_name", "comment", "min", "pts"), fx.GRAIN)


def fact_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows sharing the declared key (game date, team, player)."""
    return key_violations(fact_rows(spark, source_dir), fx.DECLARED_KEY)


def fact_preview(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """A sample of fact rows for inspection (the limit is the point)."""
    return fact_rows(spark, source_dir).limit(n)


def fact_player_season_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games, games played, points and minutes per player and season."""
    return fx.player_season_totals(fact_rows(spark, source_dir))


def fact_points_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Games whose header score disagrees with their players' points."""
    details, games = _inputs(spark, source_dir)
    return fx.points_reconciliation(fx.fact_rows(details, games), games)


def fact_additivity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season: do distinct players per team add up to distinct players?"""
    return fx.additivity_check(fact_rows(spark, source_dir))


def team_season_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins and losses per team and season."""
    return fx.team_season_standings(read_table(spark, source_dir, "games"))


def teams_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team ids repeated by the team feed, with how many distinct versions."""
    return repeated_key_report(read_table(spark, source_dir, "teams"), ["team_id"]).select(
        "team_id", "n_rows", "n_distinct"
    )


def start_position_enum_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-score start positions outside G, F, C (NULL allowed)."""
    return enum_violations(read_table(spark, source_dir, "game_details"), "start_position", START_POSITIONS)


# ------------------------------------------------------------------ stored tables


def fact_game_details_load_job(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Load the fact table: write by season, replacing only the seasons loaded.

    Declared-key violations (two games of a team on one date) are looked up in what was
    stored and written to ``fct_game_details_key_violations`` for review, not enforced.
    """
    details, games = _inputs(spark, source_dir)
    # one shuffle by game serves the dedupe, the join and the writers
    parts = storage.partitions_for(spark, details.count(), DETAILS_PER_PARTITION)
    facts = fx.fact_rows(details.repartition(parts, "game_id"), games)
    root = warehouse.rstrip("/")
    storage.write_periods(facts, f"{root}/{FACT_TABLE}", ["dim_season"],
                          sort_within=["dim_game_date", "dim_team_id", "dim_player_id"], rebalance=False)
    stored = spark.read.schema(facts.schema).parquet(f"{root}/{FACT_TABLE}")
    loaded = read_table(spark, source_dir, "games").select(F.col("season").alias("dim_season")).distinct()
    key_violations(stored.join(loaded, "dim_season", "left_semi"), fx.DECLARED_KEY).write.mode("overwrite").parquet(f"{root}/{FACT_TABLE}_key_violations")
    return stored.select(*fx.FACT_COLUMNS)


def player_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which team each player played for, and from which game day to which."""
    return fx.player_team_history(*_inputs(spark, source_dir)).select("player_id", "version", "team_id", "start_date", "end_date")


def player_team_history_job(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Rebuild and store the players' team history as a new version; earlier ones stay until removed."""
    path = f"{warehouse.rstrip('/')}/player_team_history"
    history = player_team_history(spark, source_dir)
    storage.write_version(history.sortWithinPartitions("player_id", "version"), path, (storage.latest_version(spark, path) or 0) + 1)
    return storage.read_version(spark, path, history.schema)


def game_details_quarantine_job(spark: SparkSession, source_dir: str, warehouse: str, load_id: str | None = None) -> DataFrame:
    """Write rows that fail a load check (with the reasons) and the rows that pass, in one pass over the input.

    Both are kept by ``load_id`` (default: today's date), which a rerun
    replaces.  Returns the rows quarantined by this load.
    """
    root = warehouse.rstrip("/")
    load_id = load_id or dt.date.today().isoformat()
    flagged = fx.flag_loadable(*_inputs(spark, source_dir)).withColumn("rejected", F.size("reasons") > 0)
    storage.write_split_period(flagged, {True: f"{root}/game_details_quarantine", False: f"{root}/game_details_clean"}, "rejected", "load_id", load_id)
    stored = spark.read.schema(flagged.drop("rejected").schema).parquet(f"{root}/game_details_quarantine/load_id={load_id}")
    return fx.failed_checks(stored)


def player_appearances_conform_job(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """League and open-game appearances in one table by source; returns the rows that pass all checks.

    Checked rows are stored once; the shared table, the quarantine (with every
    failed check) and the report per source and check are taken from them.
    """
    root = warehouse.rstrip("/")
    rows = fx.conform_appearances(*(read_table(spark, source_dir, t) for t in ("game_details", "open_game_details", "games", "teams")))
    checked = f"{root}/player_appearances_checked"
    storage.write_version(rows, checked, (storage.latest_version(spark, checked) or 0) + 1,
                          lambda staged: check_domain(staged, "source", fx.APPEARANCE_SOURCES, "player_appearances"))
    rows = storage.read_version(spark, checked, rows.schema)
    passed, failed = rows.where(F.size("failed") == 0).drop("failed", "n_rows"), rows.where(F.size("failed") > 0)
    for source in fx.APPEARANCE_SOURCES:
        for part, table in ((failed, "player_appearances_quarantine"), (passed, "player_appearances")):
            storage.write_period(part.where(F.col("source") == source), f"{root}/{table}", "source", source)
    report = f"{root}/player_appearances_report"
    storage.write_version(fx.appearance_report(rows), report, (storage.latest_version(spark, report) or 0) + 1)
    return storage.read_periods(spark, f"{root}/player_appearances", passed.schema, "source").select(*passed.columns)
