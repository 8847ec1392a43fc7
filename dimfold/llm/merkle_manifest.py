"""A Merkle tree over the rows of a dataset, with a proof for each row and a version of the tree for each change.

Rows are leaves.  Those of one group ascend by id, and of every two neighbouring
nodes one parent is made until a single node is left, the group's subroot;
subroots are joined to the root in the same way.  The tree is worked on in aligned
blocks of 4096 nodes, so a task holds one block at a time, whatever a group's size,
and the blocks' top nodes are the nodes of the next storey.

The tree is persistent: a changed leaf makes a version of its own that shares all
nodes with the original but the leaf's ancestors, which are copied.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROOF = "array<struct<left: string, right: string>>"


def row_hash(*columns: Column | str) -> Column:
    """Hex SHA-256 over the values of a row, each as its number of bytes, a colon and the value; `-` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def joined(*nodes: str) -> str:
    """The parent of these nodes."""
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def block_levels(nodes: list[str], whole: bool, steps: int) -> list[list[str]]:
    """All levels over a block's nodes; a block that is not a ``whole`` tree ends as high as its neighbours do."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= steps:
        levels.append([joined(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands left and right of the node on each level on the way up from node ``at``."""
    path = []
    for level in levels[:-1]:
        path.append((level[at - 1], "") if at % 2 else ("", level[at + 1] if at + 1 < len(level) else ""))
        at //= 2
    return path


def copied_path(leaf: str, proof: list[tuple[str, str]]) -> list[str]:
    """The nodes a version has for itself: the new leaf and its ancestors, up to the root."""
    nodes = [leaf]
    for left, right in proof:
        nodes.append(joined(left, nodes[-1], right))
    return nodes


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``at``, the row's place from 0 in its group, and ``size``, the group's rows, without bringing a group to one task."""
    placed = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order).withColumn(
        "part", F.spark_partition_id()).withColumn("i", F.monotonically_increasing_id()).checkpoint()
    parts = placed.groupBy("group", "part").agg(F.min("i").alias("first"), F.count("*").alias("n"))
    of_group = Window.partitionBy("group")
    parts = parts.withColumn("before", F.sum("n").over(of_group.orderBy("part")) - F.col("n")).withColumn("size", F.sum("n").over(of_group))
    return placed.join(parts, ["group", "part"]).withColumn("at", F.col("i") - F.col("first") + F.col("before")).drop("part", "i", "first", "n", "before")


def _blocks(nodes: DataFrame, steps: int):
    return nodes.withColumn("block", F.shiftright("at", steps)).groupBy("group", "block")


def _top_nodes(nodes: DataFrame, steps: int) -> DataFrame:
    """(group, at, size, node) -> the same for the storey above, one row for each block."""
    def climb(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        size = table["size"][0].as_py()
        top = block_levels(table["node"].to_pylist(), size <= 1 << steps, steps)[-1][0]
        return pa.table({"group": table["group"][:1], "at": pa.array([table["at"][0].as_py() >> steps]), "size": pa.array([-(-size >> steps)]), "node": [top]})

    return _blocks(nodes.select("group", "at", "size", "node"), steps).applyInArrow(climb, "group string, at long, size long, node string")


def _proof_array(proofs: list[list[tuple[str, str]]]) -> pa.Array:
    ends = [0]
    for p in proofs:
        ends.append(ends[-1] + len(p))
    sides = [pa.array([pair[k] for p in proofs for pair in p], pa.string()) for k in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))


def _proved(nodes: DataFrame, above: DataFrame, steps: int) -> DataFrame:
    """Rows (group, at, size, node, ...) with the proofs (group, at, subroot, root, proof) of their blocks' top nodes -> the rows with their own.

    A row whose ``changed`` is a hash also gets the nodes copied for that version.
    """
    kept = [f for f in nodes.schema.fields if f.name not in ("group", "at", "size", "node", "changed")]
    schema = ", ".join(["group string, at long, node string, changed string", *(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        f"subroot string, root string, proof {PROOF}, copied array<string>"])

    def prove(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        levels = block_levels(table["node"].to_pylist(), table["size"][0].as_py() <= 1 << steps, steps)
        onward = [(x["left"], x["right"]) for x in top["proof"][0].as_py()]
        proofs = [siblings(levels, i) + onward for i in range(len(table))]
        copies = [None if new is None else copied_path(new, p) for new, p in zip(table["changed"].to_pylist(), proofs)]
        same = {c: pa.array([top[c][0].as_py()] * len(table), pa.string()) for c in ("subroot", "root")}
        return pa.table({**{c: table[c] for c in ("group", "at", "node", "changed", *(f.name for f in kept))}, **same,
                         "proof": _proof_array(proofs), "copied": pa.array(copies, pa.list_(pa.string()))})

    return _blocks(nodes, steps).cogroup(above.select("group", F.col("at").alias("block"), "subroot", "root", "proof").groupBy("group", "block")).applyInArrow(prove, schema)


def _with_proofs(storey: DataFrame, finish, steps: int) -> DataFrame:
    """Builds the storeys above these nodes, lets ``finish`` give their groups' single top nodes a proof, and leads the proofs down again."""
    storeys = [storey]
    while True:
        top = _top_nodes(storeys[-1], steps).checkpoint()
        if top.filter("size > 1").isEmpty():
            break
        storeys.append(top)
    proofs = finish(top)
    for nodes in reversed(storeys):
        nodes = nodes if "changed" in nodes.columns else nodes.withColumn("changed", F.lit(None).cast("string"))
        proofs = _proved(nodes, proofs, steps)
    return proofs


def merkle_manifest(leaves: DataFrame, steps: int = 12) -> DataFrame:
    """Leaves (id, group, leaf, changed) -> the same rows with subroot, root, proof and version_root.

    ``leaf`` is the row's hash, ``changed`` the hash it has after a change, or null.
    ``proof`` holds, level by level from the leaf to the root, what stands left and
    right of the node on the way; hashing along it gives the root.  ``copied``
    holds the nodes of the row's own version, in which nothing else has changed,
    and ``version_root`` its root; of an unchanged row it is hashed anew from the leaf.
    Groups are strings in bytewise order, null first; equal ids, null among them,
    stand in the order of their hashes.  An empty table gives an empty one.
    A block spans ``steps`` levels.
    """
    marked = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))  # keeps the order, and null a group of its own
    rows = _numbered(leaves.select("id", marked.alias("group"), F.col("leaf").alias("node"), "changed"), "id", "node", "changed").checkpoint()

    def root_of(tops: DataFrame) -> DataFrame:
        subroots = _numbered(tops.select(F.lit("").alias("group"), F.col("group").alias("of"), "node"), "of").checkpoint()
        end = lambda top: top.select("group", "at", F.lit("").alias("subroot"), F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
        return _with_proofs(subroots, end, steps).select(F.col("of").alias("group"), F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"), "root", "proof")

    hashed = F.aggregate("proof", F.col("leaf"), lambda node, pair: F.sha2(F.concat(pair["left"], node, pair["right"]), 256))
    return _with_proofs(rows, root_of, steps).select(
        "id", F.expr("if(`group` = '', null, substring(`group`, 2))").alias("group"), F.col("node").alias("leaf"), "changed", "subroot", "root", "proof", "copied",
    ).withColumn("version_root", F.coalesce(F.element_at("copied", -1), hashed))
