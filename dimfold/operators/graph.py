"""A property graph from relational tables: typed vertices and edges whose
properties are JSON objects, plus the graph algorithms run over them.

Vertices are ``(identifier, type, properties)``; edges are
``(subject_identifier, subject_type, object_identifier, object_type,
edge_type, properties)``.  Identifiers are text so that one table can hold
every vertex type.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimfold.functions.columns import json_object
from dimfold.operators.quality import dedupe

VERTEX_TYPES = ["player", "team", "game"]
EDGE_TYPES = ["plays_against", "shares_team", "plays_in", "plays_on"]
VERTEX_KEY = ["identifier", "type"]
EDGE_KEY = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]
EDGE_COLUMNS = EDGE_KEY + ["properties"]


def to_vertices(df: DataFrame, id_col: Column | str, vertex_type: str, props: list[Column]) -> DataFrame:
    """One vertex per row: the id as text, a constant type, props as a JSON object."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    return df.select(
        ident.cast("string").alias("identifier"), F.lit(vertex_type).alias("type"), json_object(*props).alias("properties")
    )


def to_edges(df: DataFrame, subject: str, subject_type: str, obj: str, object_type: str, edge_type: Column | str,
             props: list[Column]) -> DataFrame:
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(
        F.col(subject).cast("string").alias("subject_identifier"), F.lit(subject_type).alias("subject_type"),
        F.col(obj).cast("string").alias("object_identifier"), F.lit(object_type).alias("object_type"),
        et.alias("edge_type"), json_object(*props).alias("properties"),
    )


def game_vertices(games: DataFrame) -> DataFrame:
    """Scores and winner; the visitor wins unless the home flag is 1 (NULL included)."""
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return to_vertices(games, "game_id", "game", [F.col("pts_home"), F.col("pts_away"), winner.alias("winning_team")])


def player_vertices(details: DataFrame) -> DataFrame:
    """Aggregates over every box-score row of a player (repeats and absences included)."""
    agg = details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"),
        F.array_sort(F.collect_set("team_id")).alias("teams"),
    )
    return to_vertices(agg, "player_id", "player",
                       [F.col(c) for c in ("player_name", "number_of_games", "total_points", "teams")])


def team_vertices(teams: DataFrame) -> DataFrame:
    """One vertex per team from a feed that repeats teams (one whole row kept)."""
    one = dedupe(teams, ["team_id"])
    return to_vertices(one, "team_id", "team", [
        F.col("abbreviation"), F.col("nickname"), F.col("city"), F.col("arena"),
        F.col("yearfounded").alias("year_founded"),
    ])


def appearances(details: DataFrame) -> DataFrame:
    """One box-score row per (game, player), the rows edges are built from."""
    cols = ["game_id", "player_id", "team_id", "team_abbreviation", "start_position", "pts"]
    return dedupe(details.select(*cols), ["game_id", "player_id"])


def pair_totals(apps: DataFrame, max_group_rows: int | None = 4096) -> DataFrame:
    """``(s_id, o_id, same_team, num_games, subject_points, object_points)`` of players who shared games.

    A self equi-join on the game with ``subject > object`` forms each unordered
    pair once; ``same_team`` is true if the team abbreviations are equal, false
    otherwise (NULL included).  The pairs are partially aggregated per
    task before the shuffle on the pair key.

    A game has many more pairs than appearances, so the join keeps all
    ``spark.sql.shuffle.partitions`` parts: merged by the size of their input,
    their pairs would outgrow a task's memory.

    A game with more than ``max_group_rows`` appearances is split: its subject
    side is spread over ``ceil(k / max_group_rows)`` salt buckets by player and
    its object side is copied once per bucket, so the game's pairs are formed
    by that many tasks instead of one.  Every (subject, object) row pair still
    meets exactly once; games under the limit have one bucket and are not
    copied.  ``None`` turns the split off.
    """
    if max_group_rows:
        # at most one game in max_group_rows appearances is that large
        large = apps.groupBy("game_id").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > max_group_rows)
        apps = apps.join(F.broadcast(large), "game_id", "left").withColumn(
            "_buckets", F.coalesce(F.ceil(F.col("_k") / F.lit(max_group_rows)), F.lit(1)).cast("int")
        )
        a_salt = F.pmod(F.xxhash64("player_id"), F.col("_buckets")).cast("int")
        b_salt = F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))
    else:
        a_salt = b_salt = F.lit(0)
    a = apps.select(F.col("game_id"), a_salt.alias("_salt"), F.col("player_id").alias("s_id"),
                    F.col("team_abbreviation").alias("s_team"), F.col("pts").alias("s_pts"))
    b = apps.select(F.col("game_id"), b_salt.alias("_salt"), F.col("player_id").alias("o_id"),
                    F.col("team_abbreviation").alias("o_team"), F.col("pts").alias("o_pts"))
    on, parts = ["game_id", "_salt"], int(apps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = a.repartition(parts, *on).join(b.repartition(parts, *on), on).where(F.col("s_id") > F.col("o_id"))
    same_team = F.coalesce(F.col("s_team") == F.col("o_team"), F.lit(False))
    return pairs.groupBy("s_id", "o_id", same_team.alias("same_team")).agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("s_pts").alias("subject_points"),
        F.sum("o_pts").alias("object_points"),
    )


def _with_edge_type(totals: DataFrame) -> DataFrame:
    edge_type = F.when(F.col("same_team"), F.lit("shares_team")).otherwise(F.lit("plays_against"))
    return totals.select("s_id", "o_id", edge_type.alias("edge_type"), "num_games", "subject_points", "object_points")


def pair_counts(apps: DataFrame, max_group_rows: int | None = 4096) -> DataFrame:
    """``pair_totals`` with the edge type, ``shares_team`` or ``plays_against``, for ``same_team``."""
    return _with_edge_type(pair_totals(apps, max_group_rows))


def edges_of_totals(totals: DataFrame) -> DataFrame:
    """The co-appearance edges of ``pair_totals`` rows."""
    return to_edges(_with_edge_type(totals), "s_id", "player", "o_id", "player", F.col("edge_type"),
                    [F.col("num_games"), F.col("subject_points"), F.col("object_points")])


def pair_edges(apps: DataFrame, max_group_rows: int | None = 4096) -> DataFrame:
    """Co-appearance edges between the players of each game, aggregated over games (see ``pair_totals``)."""
    return edges_of_totals(pair_totals(apps, max_group_rows))


def plays_in_edges(apps: DataFrame) -> DataFrame:
    return to_edges(apps, "player_id", "player", "game_id", "game", "plays_in", [
        F.col("start_position"), F.col("pts"), F.col("team_id"), F.col("team_abbreviation"),
    ])


def plays_on_edges(apps: DataFrame) -> DataFrame:
    """Player -> team with the number of distinct games played for the team."""
    agg = apps.groupBy("player_id", "team_id").agg(F.count(F.lit(1)).alias("num_games"))
    return to_edges(agg, "player_id", "player", "team_id", "team", "plays_on", [F.col("num_games")])


def vertex_counts(vertices: DataFrame) -> DataFrame:
    return vertices.groupBy("type").agg(F.count(F.lit(1)).alias("n"))


def top_labels(labels: DataFrame, values: DataFrame, label: str, value: str, k: int = 10, nulls_first: bool = True) -> DataFrame:
    """The k labels with the greatest value, from ``(id, label)`` and ``(id, value)`` rows.

    The maximum of each id is taken before the join, which then meets one row a
    side.  Ids sharing a label merge.  The order is total: the maximum descending
    (NULL first by default), then the label.
    """
    of_id = values.groupBy("id").agg(F.max(value).alias(value))
    best = labels.join(of_id, "id").groupBy(label).agg(F.max(value).alias(f"max_{value}"))
    order = F.col(f"max_{value}").desc_nulls_first() if nulls_first else F.col(f"max_{value}").desc_nulls_last()
    top = best.orderBy(order, F.col(label).asc()).limit(k)
    # the k rows are already in one partition after the limit; number them there
    w = Window.orderBy(order, F.col(label).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), label, f"max_{value}")


def top_by_edge_property(vertices: DataFrame, edges: DataFrame, vertex_type: str, edge_type: str, label: str,
                         prop: str, k: int = 10, nulls_first: bool = True) -> DataFrame:
    """``top_labels`` over stored vertices and their outgoing edges: label and value are read from the JSON properties."""
    v = vertices.where(F.col("type") == vertex_type).select(
        F.col("identifier").alias("id"), F.get_json_object("properties", f"$.{label}").alias(label))
    e = edges.where((F.col("edge_type") == edge_type) & (F.col("subject_type") == vertex_type)).select(
        F.col("subject_identifier").alias("id"), F.get_json_object("properties", f"$.{prop}").try_cast("int").alias(prop))
    return top_labels(v, e, label, prop, k, nulls_first)


def properties_as_map(vertices: DataFrame) -> DataFrame:
    """The JSON property bag as ``map<string,string>``; NULL-valued keys dropped.

    Numbers keep their JSON text, strings their value, arrays their compact
    JSON text.
    """
    m = F.from_json("properties", "map<string,string>")
    return vertices.select("identifier", "type", F.map_filter(m, lambda k, v: v.isNotNull()).alias("properties"))


# ------------------------------------------------------------------ graph algorithms


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = None) -> DataFrame:
    """Both directions of each edge as ``(src, dst[, weight])``."""
    cols = [weight] if weight else []
    fwd = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), *cols)
    back = edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"), *cols)
    return fwd.unionByName(back)


def degrees(pair_edges_df: DataFrame, players: DataFrame) -> DataFrame:
    """Distinct teammates and opponents per player (each pair edge counts for both ends)."""
    e = pair_edges_df.select(
        F.col("subject_identifier").cast("long").alias("a"), F.col("object_identifier").cast("long").alias("b"),
        "edge_type",
    )
    ends = e.select(F.col("a").alias("player_id"), "edge_type").unionByName(
        e.select(F.col("b").alias("player_id"), "edge_type")
    )
    counts = ends.groupBy("player_id").agg(
        F.count_if(F.col("edge_type") == "shares_team").alias("n_teammates"),
        F.count_if(F.col("edge_type") == "plays_against").alias("n_opponents"),
    )
    return players.join(counts, "player_id", "left").select(
        "player_id",
        F.coalesce("n_teammates", F.lit(0)).cast("long").alias("n_teammates"),
        F.coalesce("n_opponents", F.lit(0)).cast("long").alias("n_opponents"),
    )


def kept_partitioned(df: DataFrame, column: str, checkpointed: bool = False, partitions: int | None = None
                     ) -> DataFrame:
    """A static input of an iterative job, hash-partitioned by ``column`` once.

    Lineage is cut with a checkpoint, then the rows are hash-partitioned into
    ``partitions`` parts (default ``spark.sql.shuffle.partitions``) and kept
    on executor disks.  Joins
    on ``column`` in later rounds then shuffle only the other (changing) side;
    a lost block is rebuilt from the checkpoint.  Call ``unpersist`` when done.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    base = df if checkpointed else df.checkpoint()
    return base.repartition(n, column).persist(StorageLevel.DISK_ONLY)


EDGES_PER_PARTITION = 1_000_000


def split_by_source_degree(edges: DataFrame, hub_degree: int | None = None):
    """Split static edges into (cold, hot, hubs) for joins on ``src`` repeated every round.

    The edges are laid out in about one partition per million edges (at most
    ``spark.sql.shuffle.partitions``), since every later round shuffles its
    other side into that many parts.  A hub is a source whose edges alone
    exceed an average partition (or ``hub_degree`` when given), so there are
    fewer hubs than partitions.  ``cold`` (edges of all other sources) is kept
    hash-partitioned by ``src``; ``hot`` (the hubs' edges) keeps its
    spread-out layout and is joined against a broadcast of just the hubs'
    values (``join_on_source``), so no task holds a hub's whole edge list.
    Without hubs, ``hot`` and ``hubs`` are None.
    """
    edges = edges.checkpoint()
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    total = degree.agg(F.sum("_deg")).first()[0] or 0
    cap = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(cap, -(-total // EDGES_PER_PARTITION)))
    if hub_degree is None:
        hub_degree = max(1, -(-total // parts))
    hubs = degree.where(F.col("_deg") > hub_degree).select("src").checkpoint()
    if hubs.limit(1).count() == 0:
        return kept_partitioned(edges, "src", checkpointed=True, partitions=parts), None, None
    hot = edges.join(F.broadcast(hubs), "src", "left_semi")
    cold = kept_partitioned(edges.join(F.broadcast(hubs), "src", "left_anti"), "src", checkpointed=True,
                            partitions=parts)
    return cold, hot, hubs


def join_on_source(cold: DataFrame, hot: DataFrame | None, hubs: DataFrame | None, values: DataFrame,
                   how: str) -> DataFrame:
    """Join split edges to per-vertex ``values`` (one row per ``src``)."""
    out = cold.join(values, "src", how)
    if hot is not None:
        hub_values = values.join(F.broadcast(hubs), "src", "left_semi")
        out = out.unionByName(hot.join(F.broadcast(hub_values), "src", how))
    return out


def join_by_group_size(members: DataFrame, groups: DataFrame, key: str, size_col: str,
                       max_broadcast_groups: int = 100_000) -> DataFrame:
    """Join each member row to its group's row when some groups are huge.

    ``groups`` holds one row per ``key`` with the group's member count in
    ``size_col``.  A plain join on ``key`` would send all members of a giant
    group to one task.  Instead, groups with more than ``total /
    max_broadcast_groups`` members (so at most ``max_broadcast_groups`` of
    them, whatever the data size) are broadcast and joined without a shuffle;
    the members of all other groups, found by a broadcast anti join, take a
    shuffled join in which no key holds more than that share of the rows.
    """
    total = groups.agg(F.sum(size_col)).first()[0] or 0
    threshold = max(1, -(-total // max_broadcast_groups))
    big = groups.where(F.col(size_col) > threshold)
    hot = members.join(F.broadcast(big), key)
    cold = members.join(F.broadcast(big.select(key)), key, "left_anti").join(
        groups.where(F.col(size_col) <= threshold), key
    )
    return hot.unionByName(cold)


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame, max_iterations: int = 500,
                         hub_degree: int | None = None) -> DataFrame:
    """Label each vertex with the smallest vertex id reachable from it.

    Min-label propagation: each round a vertex takes the smallest label among
    itself and its neighbours (one join of the edges with the labels on the
    edge's source, then a partially aggregated minimum per vertex), so the
    number of rounds is the graph's diameter.  Every join is keyed by vertex
    id, never by label, so a giant component does not turn into one hot key,
    and hub vertices' edges are split off (``split_by_source_degree``).
    Every round is checkpointed to the session's checkpoint folder, so lineage
    stays short and a lost executor only costs the current round.  Raises if
    the labels have not settled after ``max_iterations`` rounds.  Component
    sizes are attached with ``join_by_group_size``, so one giant component
    does not land in a single task.
    ``vertices``: ``id``; ``edges``: ``src, dst`` (either direction).
    """
    cold, hot, hubs = split_by_source_degree(undirected(edges.select("src", "dst")).distinct(), hub_degree)
    labels = vertices.select(F.col("id"), F.col("id").alias("label")).distinct().checkpoint()
    for _ in range(max_iterations):
        from_nbrs = join_on_source(cold, hot, hubs, labels.withColumnRenamed("id", "src"), "inner").select(
            F.col("dst").alias("id"), "label"
        )
        new = labels.unionByName(from_nbrs).groupBy("id").agg(F.min("label").alias("label")).checkpoint()
        changed = new.alias("n").join(labels.alias("o"), "id").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            cold.unpersist()
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size")).checkpoint()
            out = join_by_group_size(labels, sizes, "label", "component_size")
            return out.select("id", F.col("label").alias("component_id"), "component_size")
    raise RuntimeError(f"connected components did not settle in {max_iterations} rounds")


def separation(members: DataFrame, start: str | None = None) -> DataFrame:
    """``(member, group)`` rows -> each member's distance: the least number of shared groups on a way from ``start``.

    ``start`` defaults to the smallest member.  Members that no way reaches have
    distance null; null groups link nobody.  Each round goes from the members
    found last to their groups and on to those groups' members, so a large group
    costs its rows, never its pairs.  There are as many rounds as the largest distance.
    """
    members = members.where(F.col("member").isNotNull()).select("member", "group").distinct().checkpoint()
    links = members.where(F.col("group").isNotNull())
    if start is None:
        start = members.agg(F.min("member")).first()[0]
    latest = members.where(F.col("member") == F.lit(start)).select("member").distinct().withColumn("distance", F.lit(0)).checkpoint()
    found, distance = latest, 0
    while not latest.isEmpty():
        distance += 1
        groups = links.join(latest.select("member"), "member", "left_semi").select("group").distinct()
        latest = links.join(groups, "group", "left_semi").select("member").distinct().join(found, "member", "left_anti").withColumn(
            "distance", F.lit(distance)).checkpoint()
        found = found.unionByName(latest)
        if distance % 20 == 0:  # keeps the plan short on long chains
            found = found.checkpoint()
    return members.select("member").distinct().join(found, "member", "left")


def pagerank(spark: SparkSession, vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 2e-5,
             max_iterations: int = 500, hub_degree: int | None = None) -> DataFrame:
    """Weighted PageRank of an undirected graph; isolated vertices spread their
    mass uniformly, and ranks sum to 1.

    ``vertices``: ``id``; ``edges``: ``src, dst, weight`` holding both
    directions of every undirected edge, so every vertex with an edge also
    has out-edges and only isolated vertices are dangling.

    The edges are kept hash-partitioned by source (``split_by_source_degree``;
    hubs' edges stay spread and meet a broadcast of the hubs' values), so a
    round shuffles only per-vertex values, never the edges.

    The fixed point ``r = (1 - d)/N + d * (P^T r + D/N)`` adds the same
    constant to every vertex, so ``r`` is proportional to the solution of
    ``x = 1 + d * P^T x`` (``x = 1`` on isolated vertices), and no global value
    is needed per round.  An undirected graph's walk matrix has real
    eigenvalues, so the rounds are Chebyshev steps, which mix the last two
    results: with ``d = 0.85`` the error shrinks by about 0.56 a round, where
    plain iteration reaches 0.85.  All start at ``1 / (1 - d)``, which gives each
    component its final total from the first round on.

    Each round is checkpointed, and one small aggregate measures the largest
    relative change; iteration stops below ``tol``, when the remaining relative
    error is a few times ``tol``, and raises after ``max_iterations`` rounds.
    """
    v = vertices.select("id").distinct().checkpoint()
    cold, hot, hubs = split_by_source_degree(edges.select("src", "dst", "weight"), hub_degree)
    kept = cold if hot is None else cold.unionByName(hot)
    start = F.lit(1.0 / (1.0 - damping))
    # one row per vertex with edges: its edges' total weight, this round's value and the one before
    state = kept.groupBy(F.col("src").alias("id")).agg(F.sum("weight").cast("double").alias("w")).select(
        "id", "w", start.alias("x"), start.alias("before")).checkpoint()
    step = 1.0
    for rounds in range(1, max_iterations + 1):
        if rounds > 1:
            step = 1.0 / (1.0 - damping ** 2 * (0.5 if rounds == 2 else step / 4))
        shares = state.select(F.col("id").alias("src"), (F.col("x") / F.col("w")).alias("share"))
        received = join_on_source(cold, hot, hubs, shares, "inner").select(
            F.col("dst").alias("id"), (F.col("share") * F.col("weight")).alias("got"))
        # the state's rows join the sum instead of a second shuffle
        both = received.unionByName(state, allowMissingColumns=True).groupBy("id").agg(
            F.sum("got").alias("got"), *(F.max(c).alias(c) for c in ("w", "x", "before")))
        mixed = F.lit(step) * (F.lit(1.0) + F.lit(damping) * F.col("got") - F.col("before")) + F.col("before")
        state = both.select("id", "w", mixed.alias("new"), F.col("x").alias("before")).withColumnRenamed("new", "x").checkpoint()
        change = state.agg(F.max(F.abs(F.col("x") - F.col("before")) / F.greatest(F.col("x"), F.lit(1.0)))).first()[0]
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks have not settled after {max_iterations} rounds; allow more or a larger tol")
    full = v.join(state.select("id", "x"), "id", "left").select("id", F.coalesce("x", F.lit(1.0)).alias("x")).checkpoint()
    cold.unpersist()
    total = full.agg(F.sum("x")).first()[0]
    if not total:
        return spark.createDataFrame([], "id long, rank double")
    return full.select("id", (F.col("x") / F.lit(total)).alias("rank"))
