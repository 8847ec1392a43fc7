"""The games property graph: game, player and team vertices; pair, plays_in
and plays_on edges; and the reports and algorithms over them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.operators import graph as g
from dimfold.operators.quality import check_domain, check_keys, check_table, dedupe
from dimfold.sources import storage
from dimfold.sources.tables import read_table

VERTICES = T.StructType([
    T.StructField("identifier", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StringType()),
])
EDGES = T.StructType([T.StructField(c, T.StringType()) for c in g.EDGE_COLUMNS])


def _details(spark, source_dir):
    return read_table(spark, source_dir, "game_details")


def graph_game_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One vertex per game with its scores and winning team."""
    return g.game_vertices(read_table(spark, source_dir, "games"))


def graph_player_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One vertex per player aggregated over all of its box-score rows."""
    return g.player_vertices(_details(spark, source_dir))


def graph_team_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One vertex per team from the repeating team feed."""
    return g.team_vertices(read_table(spark, source_dir, "teams"))


def graph_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """All vertices: games, players and teams."""
    return graph_game_vertices(spark, source_dir).unionByName(graph_player_vertices(spark, source_dir)).unionByName(
        graph_team_vertices(spark, source_dir)
    )


def appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    return g.appearances(_details(spark, source_dir))


def graph_pair_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """shares_team / plays_against edges between players of the same game."""
    return g.pair_edges(appearances(spark, source_dir))


def open_game_pair_edges(spark: SparkSession, source_dir: str, max_group_rows: int = 256) -> DataFrame:
    """Pair edges of open games, which anyone may enter, so that one game can hold most of all pairs.

    A game of more than ``max_group_rows`` players is divided over several tasks.
    """
    rows = read_table(spark, source_dir, "open_game_details").select("game_id", "player_id", "team_abbreviation", "pts")
    return g.pair_edges(dedupe(rows, ["game_id", "player_id"]), max_group_rows)


def graph_plays_in_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """One player -> game edge per appearance."""
    return g.plays_in_edges(appearances(spark, source_dir))


def graph_plays_on_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player -> team edges with the number of games played for the team."""
    return g.plays_on_edges(appearances(spark, source_dir))


def graph_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """All edges: pairs, plays_in and plays_on, from one deduplicated appearance set."""
    apps = appearances(spark, source_dir)
    return g.pair_edges(apps).unionByName(g.plays_in_edges(apps)).unionByName(g.plays_on_edges(apps))


def graph_vertex_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of vertices per type."""
    return g.vertex_counts(graph_vertices(spark, source_dir))


def graph_top_players(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k player names with the highest single-game points (NULL first)."""
    names = _details(spark, source_dir).groupBy(F.col("player_id").alias("id")).agg(F.max("player_name").alias("player_name"))
    points = appearances(spark, source_dir).select(F.col("player_id").alias("id"), "pts")
    return g.top_labels(names, points, "player_name", "pts", k).withColumnRenamed("max_pts", "max_points")


def graph_properties_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vertex table with properties as a string map."""
    return g.properties_as_map(graph_vertices(spark, source_dir))


def graph_player_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct teammates and opponents per player over all games."""
    apps = appearances(spark, source_dir)
    players = apps.select("player_id").distinct()
    return g.degrees(g.pair_edges(apps), players)


def _pair_graph(spark: SparkSession, source_dir: str, edge_type: str):
    apps = appearances(spark, source_dir)
    players = _details(spark, source_dir).select(F.col("player_id").alias("id")).distinct()
    edges = g.pair_counts(apps).where(F.col("edge_type") == edge_type).select(
        F.col("s_id").alias("src"), F.col("o_id").alias("dst"), F.col("num_games").cast("double").alias("weight"))
    return players, edges


def graph_teammate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the teammate graph, named by their smallest player id."""
    players, edges = _pair_graph(spark, source_dir, "shares_team")
    cc = g.connected_components(spark, players, edges)
    return cc.select(F.col("id").alias("player_id"), "component_id", "component_size")


def graph_player_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank over the opponent graph, edges weighted by games played against."""
    players, edges = _pair_graph(spark, source_dir, "plays_against")
    ranks = g.pagerank(spark, players, g.undirected(edges, weight="weight"))
    return ranks.select(F.col("id").alias("player_id"), "rank")


# ------------------------------------------------------------------ stored tables


def _write_by(df: DataFrame, path: str, col: str) -> None:
    # rebalance, not repartition: a large type is split over several writers
    df.hint("rebalance", col).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(col).parquet(path)


def graph_vertices_job(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Build, check and store the vertex table (partitioned by type, replacing it).

    The table is built once and kept on executor disks while it is checked
    and written (a lost block is rebuilt from its lineage).
    """
    v = graph_vertices(spark, source_dir).persist(StorageLevel.DISK_ONLY)
    check_table(v, g.VERTEX_KEY, "vertices", {"type": g.VERTEX_TYPES})
    path = f"{warehouse.rstrip('/')}/vertices"
    _write_by(v, path, "type")
    v.unpersist()
    return spark.read.schema(VERTICES).parquet(path).select("identifier", "type", "properties")


def graph_edges_job(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Build, check and store the edge table (partitioned by edge type, replacing it).

    Appearances and pair totals are built once and kept on executor disks.  Both
    already lie by the ids that make an edge unique, so their keys are checked where
    they are; an edge becomes text only as it is written, and isn't shuffled again.
    """
    apps = appearances(spark, source_dir).persist(StorageLevel.DISK_ONLY)
    pairs = g.pair_totals(apps).persist(StorageLevel.DISK_ONLY)
    check_keys(pairs, ["s_id", "o_id", "same_team"], "edges between players")
    check_keys(apps, ["game_id", "player_id"], "plays_in edges")
    check_keys(apps.groupBy("player_id", "team_id").count(), ["player_id", "team_id"], "plays_on edges")
    e = g.edges_of_totals(pairs).unionByName(g.plays_in_edges(apps)).unionByName(g.plays_on_edges(apps))
    for column, allowed in (("edge_type", g.EDGE_TYPES), ("subject_type", g.VERTEX_TYPES), ("object_type", g.VERTEX_TYPES)):
        check_domain(e, column, allowed, "edges")
    path = f"{warehouse.rstrip('/')}/edges"
    for edge_type in g.EDGE_TYPES:
        storage.write_period(e.where(F.col("edge_type") == edge_type), path, "edge_type", edge_type)
    pairs.unpersist()
    apps.unpersist()
    return spark.read.schema(EDGES).parquet(path).select(*g.EDGE_COLUMNS)
