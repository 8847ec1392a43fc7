"""The actors dimension: cumulative yearly snapshots of film credits, their
type-2 history, and the type-0/1/3 views and checks around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.functions.columns import QUALITY_CLASSES
from dimfold.operators import dimensions as dim
from dimfold.operators.graph import separation
from dimfold.operators.quality import check_keys, check_table, repeated_key_report
from dimfold.sources import storage
from dimfold.sources.tables import read_table

FIRST_YEAR = 1970
LAST_YEAR = 2021

FILM = T.StructType([
    T.StructField("film", T.StringType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.DecimalType(3, 1)),
    T.StructField("filmid", T.LongType()),
])
ACTORS = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("films", T.ArrayType(FILM)),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("current_year", T.IntegerType()),
])
ACTORS_HISTORY = T.StructType([
    T.StructField("actorid", T.StringType()),
    T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("start_year", T.IntegerType()),
    T.StructField("end_year", T.IntegerType()),
    T.StructField("snapshot_year", T.IntegerType()),
])
ACTORS_TABLE = "actors"
RECENT_ACTORS_TABLE = "actors_recent_films"
HISTORY_TABLE = "actors_history_scd"


def credits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "actor_films")


def _table(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _check_snapshot(df: DataFrame) -> None:
    check_table(df, ["actorid", "current_year"], ACTORS_TABLE, {"quality_class": QUALITY_CLASSES})


# ---------------------------------------------------------------- read-only views


def snapshots(spark: SparkSession, source_dir: str, start=FIRST_YEAR, end=LAST_YEAR) -> DataFrame:
    """Cumulative snapshots for ``[start, end]``, built in one pass from the credits."""
    return dim.cumulative_snapshots(credits(spark, source_dir), start, end).select(*dim.STATE_COLUMNS)


def yearly_states(spark: SparkSession, source_dir: str, start=FIRST_YEAR, end=LAST_YEAR) -> DataFrame:
    """Snapshots without the film arrays: class and activity per actor and year."""
    return dim.cumulative_snapshots(credits(spark, source_dir), start, end, with_items=False)


def actors_history_flatten(spark: SparkSession, source_dir: str, year=LAST_YEAR) -> DataFrame:
    """The nested film history of one snapshot turned back into flat credit rows."""
    return dim.flatten_history(snapshots(spark, source_dir, year, year))


def actors_scd2(spark: SparkSession, source_dir: str, as_of=LAST_YEAR) -> DataFrame:
    """Type-2 validity ranges of (quality_class, is_active) up to ``as_of``."""
    return dim.scd2_from_snapshots(yearly_states(spark, source_dir, FIRST_YEAR, as_of), as_of)


def actors_scd2_point_in_time(spark: SparkSession, source_dir: str, as_of=LAST_YEAR) -> DataFrame:
    """Each credit with the actor's type-2 version valid in the credit's year."""
    facts = credits(spark, source_dir).select("actorid", "filmid", "year")
    out = dim.scd2_point_in_time(facts, actors_scd2(spark, source_dir, as_of))
    return out.select("actorid", "filmid", "year", "quality_class", "is_active", "start_year", "end_year")


def _type013(spark: SparkSession, source_dir: str, as_of=LAST_YEAR) -> DataFrame:
    summaries = dim.period_summaries(credits(spark, source_dir), with_items=False)
    return dim.scd_type0_1_3(summaries, as_of)


def actors_scd0_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 0: each actor's first-year class, never updated."""
    return _type013(spark, source_dir).select("actorid", "first_year", F.col("original_class").alias("quality_class"))


def actors_scd1_latest(spark: SparkSession, source_dir: str, as_of=LAST_YEAR) -> DataFrame:
    """Type 1: the current class and activity as of ``as_of``; history overwritten."""
    return _type013(spark, source_dir, as_of).select(
        "actorid", F.col("current_class").alias("quality_class"), "is_active", "last_active_year"
    )


def actors_scd3_original_current(spark: SparkSession, source_dir: str, as_of=LAST_YEAR) -> DataFrame:
    """Type 3: original and current class side by side."""
    t = _type013(spark, source_dir, as_of)
    return t.select(
        "actorid", "original_class", "current_class",
        (~F.col("original_class").eqNullSafe(F.col("current_class"))).alias("changed"),
    )


def actor_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actor ids spelled more than one way in the credit feed."""
    c = credits(spark, source_dir)
    return (
        c.groupBy("actorid")
        .agg(F.array_sort(F.collect_set("actor")).alias("names"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.size("names") >= 2)
    )


def actors_class_distribution(spark: SparkSession, source_dir: str, start=FIRST_YEAR, end=LAST_YEAR) -> DataFrame:
    """Actors per year and class (NULL class as its own group), split by activity."""
    return yearly_states(spark, source_dir, start, end).groupBy("current_year", "quality_class").agg(
        F.count(F.lit(1)).alias("n_actors"), F.count_if("is_active").alias("n_active")
    )


def actors_class_transitions(spark: SparkSession, source_dir: str, start=FIRST_YEAR, end=LAST_YEAR) -> DataFrame:
    """Actors moving from one class in year Y-1 to another in Y (unchanged pairs included)."""
    states = yearly_states(spark, source_dir, start, end)
    w = Window.partitionBy("actorid").orderBy("current_year")
    paired = states.select(
        F.col("current_year").alias("year"),
        F.lag("quality_class").over(w).alias("from_class"),
        F.col("quality_class").alias("to_class"),
        F.lag("current_year").over(w).alias("_prev_year"),
    ).where(F.col("_prev_year").isNotNull())
    return paired.groupBy("year", "from_class", "to_class").agg(F.count(F.lit(1)).alias("n_actors"))


def actor_films_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit keys (actorid, filmid, year) found in two or more raw rows."""
    return repeated_key_report(credits(spark, source_dir), ["actorid", "filmid", "year"])


# ------------------------------------------------------------------ stateful jobs

CREDITS_PER_PARTITION = 100_000  # a credit is repeated in every later year's snapshot


def write_snapshots(spark: SparkSession, source_dir: str, warehouse: str, start: int, end: int, years=None, keep_years: int | None = None,
                    table: str = ACTORS_TABLE) -> None:
    """Build the snapshots ``start..end`` (of these only ``years``, if given) from the credits and store them, one partition per year."""
    rows = credits(spark, source_dir)
    parts = storage.partitions_for(spark, rows.count(), CREDITS_PER_PARTITION)
    snaps = dim.cumulative_snapshots(rows, start, end, keep_years=keep_years, partitions=parts).select(*dim.STATE_COLUMNS)
    if years is not None:
        snaps = snaps.where(F.col("current_year").isin(years))
    storage.write_periods(snaps, _table(warehouse, table), ["current_year"], sort_within=["actorid"], rebalance=False)


def read_actors(spark: SparkSession, warehouse: str, years=None) -> DataFrame:
    return storage.read_periods(spark, _table(warehouse, ACTORS_TABLE), ACTORS, "current_year", years)


def read_history(spark: SparkSession, warehouse: str, snapshot_year: int) -> DataFrame:
    return storage.read_periods(spark, _table(warehouse, HISTORY_TABLE), ACTORS_HISTORY, "snapshot_year",
                                [snapshot_year])


def actors_cumulative_backfill_job(spark: SparkSession, source_dir: str, warehouse: str,
                                   start=FIRST_YEAR, end=LAST_YEAR) -> DataFrame:
    """Write every snapshot year in ``[start, end]`` that is not stored yet.

    The missing years are built in one pass and committed together, so a
    stopped run resumes at the first missing year and a rerun changes nothing.
    Keys are unique by construction (one group per actor, exploded over
    distinct years), so the rows are written without a second validation pass.
    """
    path = _table(warehouse, ACTORS_TABLE)
    stored = {int(v) for v in storage.stored_periods(spark, path, "current_year")}
    missing = [y for y in range(start, end + 1) if y not in stored]
    if missing:
        write_snapshots(spark, source_dir, warehouse, missing[0], end, missing)
    return read_actors(spark, warehouse, list(range(start, end + 1)))


def actors_recent_films_job(spark: SparkSession, source_dir: str, warehouse: str, start=FIRST_YEAR, end=LAST_YEAR,
                            keep_years: int | None = 10) -> DataFrame:
    """Write snapshots ``start..end`` whose films cover only the latest ``keep_years`` years (``None``: all).

    They stand in a table of their own; a rerun of any range replaces those years with the same rows.
    """
    path = _table(warehouse, RECENT_ACTORS_TABLE)
    write_snapshots(spark, source_dir, warehouse, start, end, keep_years=keep_years, table=RECENT_ACTORS_TABLE)
    return storage.read_periods(spark, path, ACTORS, "current_year", range(start, end + 1))


def actors_cumulative_year_job(spark: SparkSession, source_dir: str, warehouse: str, year=LAST_YEAR,
                               first: bool = False) -> DataFrame:
    """Merge year ``year`` into the stored snapshot of ``year - 1`` and write snapshot ``year``.

    Reads only partition ``year - 1`` and the year's credits; replaces
    partition ``year``, so a rerun leaves the same partition.  The previous year
    must be stored unless this is the ``first`` year of the table.
    """
    path = _table(warehouse, ACTORS_TABLE)
    prev = storage.read_previous(spark, path, ACTORS, "current_year", year - 1, first)
    year_credits = credits(spark, source_dir).where(F.col("year") == year)
    snap = dim.cumulate_period(prev, year_credits, year)
    storage.write_period(snap, path, "current_year", year, sort_within=["actorid"],
                         check=lambda rows: _check_snapshot(rows.withColumn("current_year", F.lit(year))))
    return read_actors(spark, warehouse, [year])


def actors_scd2_backfill_job(spark: SparkSession, source_dir: str, warehouse: str, as_of=LAST_YEAR) -> DataFrame:
    """Write the whole type-2 history as of ``as_of`` under ``snapshot_year = as_of``.

    Versions are unique per (actorid, start_year) by construction (one group
    per run of equal years), so no second validation pass is made.
    """
    hist = actors_scd2(spark, source_dir, as_of)
    storage.write_period(hist, _table(warehouse, HISTORY_TABLE), "snapshot_year", as_of,
                         sort_within=["actorid", "start_year"])
    return read_history(spark, warehouse, as_of)


def actors_scd2_incremental_job(spark: SparkSession, source_dir: str, warehouse: str, year=LAST_YEAR,
                                snapshot: DataFrame | None = None, first: bool = False) -> DataFrame:
    """Advance the stored history from ``year - 1`` to ``year``.

    Reads only history ``snapshot_year = year - 1``.  The year's snapshot is
    ``snapshot`` when given (the stored actors partition), else derived from
    the credits.  The full history is written under ``snapshot_year = year``.
    """
    path = _table(warehouse, HISTORY_TABLE)
    hist = storage.read_previous(spark, path, ACTORS_HISTORY, "snapshot_year", year - 1, first)
    if snapshot is None:
        snapshot = yearly_states(spark, source_dir, year, year)
    advanced = dim.scd2_advance(hist, snapshot, year)
    storage.write_period(advanced, path, "snapshot_year", year, sort_within=["actorid", "start_year"],
                         check=lambda rows: check_keys(rows, ["actorid", "start_year"], HISTORY_TABLE))
    return read_history(spark, warehouse, year)


def actors_yearly_run(spark: SparkSession, source_dir: str, warehouse: str, year=LAST_YEAR, first: bool = False) -> DataFrame:
    """The yearly entry point: snapshot ``year``, then the history advanced to ``year``.

    Both steps replace what they write, so a restarted run redoes the year
    with identical output.
    """
    snap = actors_cumulative_year_job(spark, source_dir, warehouse, year, first)
    return actors_scd2_incremental_job(spark, source_dir, warehouse, year,
                                       snapshot=snap.select("actorid", "quality_class", "is_active"), first=first)


def actors_replay_from_year_job(spark: SparkSession, source_dir: str, warehouse: str, from_year=2000,
                                end=LAST_YEAR, run_id: str | None = None, chunk_years: int = 5) -> DataFrame:
    """Rewrite snapshots ``from_year..end`` after a correction to year ``from_year``.

    Starts from the stored snapshot of ``from_year - 1`` (read, never
    rewritten) and the credits of the replayed years, and builds the replayed
    years in closed form.  ``chunk_years`` are committed at a time, each chunk
    continuing from the snapshot the previous chunk wrote, with a progress
    marker after each commit.  A replay that was stopped continues at the first
    year it has not rewritten; once it has finished, the next call starts anew.
    A caller that names its ``run_id`` gets a no-op for a finished one instead.
    """
    path = _table(warehouse, ACTORS_TABLE)
    attempt = 1
    while run_id is None and str(end) in storage.stored_periods(spark, f"{path}/_replay_{from_year}-{end}-{attempt}", "through"):
        attempt += 1
    progress = f"{path}/_replay_{run_id or f'{from_year}-{end}-{attempt}'}"
    done_through = max(map(int, storage.stored_periods(spark, progress, "through")), default=from_year - 1)
    first = done_through + 1
    while first <= end:
        last = min(end, first + chunk_years - 1)
        initial = storage.read_previous(spark, path, ACTORS, "current_year", first - 1, first=False)
        replayed = dim.cumulative_snapshots(credits(spark, source_dir), first, last, initial=initial)
        storage.write_periods(replayed.select(*dim.STATE_COLUMNS), path, ["current_year"], sort_within=["actorid"])
        spark.createDataFrame([(first, last)], "from_year int, to_year int").write.mode("overwrite").json(
            f"{progress}/through={last}"
        )
        first = last + 1
    return read_actors(spark, warehouse, list(range(from_year, end + 1)))


def actor_separation(spark: SparkSession, source_dir: str, start: str | None = None) -> DataFrame:
    """How many shared films link each actor to ``start`` (default: the smallest id); null if none do."""
    credits = read_table(spark, source_dir, "actor_films").select(F.col("actorid").alias("member"), F.col("filmid").alias("group"))
    return separation(credits, start).withColumnRenamed("member", "actorid")
