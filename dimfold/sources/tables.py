"""The six raw inputs and their explicit schemas.

Every job reads through ``read_table`` so that a producer changing a column type
fails the read instead of silently changing results.  Each table lives at
``<source_dir>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_BOX_SCORE_MEASURES = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
    "ast", "stl", "blk", "TO", "pf", "pts", "plus_minus",
]

ACTOR_FILMS = T.StructType([
    T.StructField("actor", T.StringType()),
    T.StructField("actorid", T.StringType()),
    T.StructField("film", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("rating", T.DecimalType(3, 1)),
    T.StructField("filmid", T.LongType()),
])

GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("game_date_est", T.DateType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("visitor_team_id", T.LongType()),
    T.StructField("pts_home", T.IntegerType()),
    T.StructField("pts_away", T.IntegerType()),
    T.StructField("home_team_wins", T.IntegerType()),
])

GAME_DETAILS = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_abbreviation", T.StringType()),
        T.StructField("team_city", T.StringType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("start_position", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("min", T.StringType()),
    ]
    + [T.StructField(m, T.IntegerType()) for m in _BOX_SCORE_MEASURES]
)

OPEN_GAME_DETAILS = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("team_abbreviation", T.StringType()),
    T.StructField("pts", T.IntegerType()),
])

TEAMS = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("arena", T.StringType()),
    T.StructField("yearfounded", T.IntegerType()),
])

WEB_EVENTS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("event_time", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "actor_films": ACTOR_FILMS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "open_game_details": OPEN_GAME_DETAILS,
    "teams": TEAMS,
    "web_events": WEB_EVENTS,
}

BOX_SCORE_MEASURES = list(_BOX_SCORE_MEASURES)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream with its declared schema.

    A folder is watched for new files.  A table stored as a single file is
    named through a one-file glob, since a stream's base path must be a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(source_dir, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
