"""Near-duplicate embeddings by lattice hashing.

A table projects vectors onto eight random directions and keys them by the
nearest point of the E8 lattice; they also enter the cell of the nearest point of
the lattice's other half, so a pair separated by one boundary still meets.  Cells
are compared by exact cosine.  A large cell is dealt out as pairs of blocks.

Cells only give the components.  Linked vectors always share a component, so the
links of each vector are then counted inside it, again over pairs of blocks: no
pair of vectors is ever written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.components import connected_components
from dimfold.llm.textblocks import mix

TABLES = 16
SCALE = 0.8  # lattice units per unit of distance
BLOCK = 1024


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum (the lattice D8)."""
    near = np.rint(x)
    off = x - near
    rows = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[rows]).argmax(axis=1)
    near[rows, worst] += np.where(off[rows, worst] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest E8 point of each row, and the nearest of the half of the lattice which that one is not in."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return np.where(first, whole, half), np.where(first, half, whole)


def _keys(unit: np.ndarray, tables: int) -> np.ndarray:
    """Cell keys, two for each table; the projections depend on the dimension and table only."""
    out = []
    for t in range(tables):
        directions = np.random.default_rng([unit.shape[1], t]).normal(size=(unit.shape[1], 8)) * SCALE
        for points in lattice_points(unit @ directions):
            key = np.full(len(unit), t + 1, np.uint64)
            for column in (2 * points).astype(np.int64).T:
                key = mix(key * np.uint64(31) + column.astype(np.uint64))
            out.append(key.astype(np.int64))
    return np.stack(out, axis=1)


def _unit(vectors: list[bytes]) -> np.ndarray:
    x = np.stack([np.frombuffer(v, "<f8") for v in vectors])
    return x / np.linalg.norm(x, axis=1)[:, None]


def _dealt(rows: DataFrame, block: int) -> DataFrame:
    """Rows (key, id, ...) -> also (lo, hi, side): each pair of a key's rows meets in one (key, lo, hi).  Keys of one row go."""
    sizes = rows.groupBy("key").agg(F.count("*").alias("c")).filter("c > 1").select("key", F.ceil(F.col("c") / block).cast("int").alias("blocks"))
    return (
        rows.join(sizes, "key").withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("lo", F.least("side", "other")).withColumn("hi", F.greatest("side", "other"))
        .repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi").select("key", "lo", "hi", "side", "id", "n", "vector")
    )


def _runs(batches):
    """Tables of the rows that share (key, lo, hi), from sorted batches; such a run may span batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None and len(held) else table
        if not len(table):
            continue
        marks = np.stack([table[c].to_numpy() for c in ("key", "lo", "hi")])
        cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
        starts = np.concatenate([[0], cuts])
        for a, b in zip(starts[:-1], starts[1:]):
            yield table.slice(a, b - a)
        held = table.slice(starts[-1]).combine_chunks()
    if held is not None and len(held):
        yield held


def _linked(run: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and which of them link; between two blocks, pairs inside a block are left to its own run."""
    unit, side = _unit(run["vector"].to_pylist()), run["side"].to_numpy()
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    if run["lo"][0].as_py() != run["hi"][0].as_py():
        near &= side[:, None] != side[None, :]
    return run["id"].to_numpy(), near


def _forest(batches, threshold: float):
    for run in _runs(batches):
        if len(run) < 2:
            continue
        ids, near = _linked(run, threshold)
        rows = np.flatnonzero(near.any(axis=1))
        if not len(rows):
            continue
        near = near[np.ix_(rows, rows)]
        label = np.arange(len(rows))
        while True:  # smallest label among neighbours, until it holds
            least = np.minimum(label, np.where(near, label[None, :], len(rows)).min(axis=1))
            if (least == label).all():
                break
            label = least
        yield pa.record_batch({"u": ids[rows], "v": ids[rows[label]]})


def _counts(batches, threshold: float):
    for run in _runs(batches):
        ids, near = _linked(run, threshold)
        yield pa.record_batch({"id": ids, "links": near.astype(np.int64) @ run["n"].to_numpy()})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, tables: int = TABLES, block: int = BLOCK) -> DataFrame:
    """One row per vector: id, n_links (other vectors at a cosine of at least ``threshold``), component_id (smallest id reachable), kept.

    Vectors that are null, empty, zero, or hold a null or a non-finite component
    link with nothing; so do vectors of different length.  Ids are unique longs.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("x"))
    good = rows.filter("size(x) > 0 and forall(x, v -> v is not null and not isnan(v) and abs(v) < double('Infinity')) and exists(x, v -> v != 0)")

    def pack(batches):
        for batch in batches:
            found = [np.array(x.as_py(), "<f8") for x in batch.column(1)]
            found = [x / np.abs(x).max() for x in found]  # squares of extreme components stay finite
            yield pa.record_batch({"id": batch.column(0), "vector": pa.array([x.tobytes() for x in found], pa.binary())})

    packed = good.mapInArrow(pack, "id long, vector binary").withColumn("same", F.sha2("vector", 256)).checkpoint()
    classes = packed.groupBy("same").agg(F.min("id").alias("rep"), F.count("*").alias("n"))
    reps = packed.join(classes.select(F.col("rep").alias("id"), "n"), "id").select("id", "n", "vector").checkpoint()

    def hashed(batches):
        for batch in batches:
            raw = batch.column(2).to_pylist()
            for size in {len(v) for v in raw}:
                at = [i for i, v in enumerate(raw) if len(v) == size]
                for k in range(0, len(at), 500):
                    some = pa.array(at[k:k + 500])
                    part = batch.take(some)
                    keys = _keys(_unit(part.column(2).to_pylist()), tables)
                    row = np.repeat(np.arange(len(part)), keys.shape[1])
                    spread = part.take(pa.array(row))
                    yield pa.record_batch([pa.array(keys.ravel() ^ size), *spread.columns], names=["key", "id", "n", "vector"])

    cells = reps.mapInArrow(hashed, "key long, id long, n long, vector binary")
    forest = _dealt(cells, block).mapInArrow(lambda b: _forest(b, threshold), "u long, v long")
    found = connected_components(forest).checkpoint()
    inside = reps.join(found, "id").select(F.col("component").alias("key"), "id", "n", "vector")
    links = _dealt(inside, block).mapInArrow(lambda b: _counts(b, threshold), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    state = classes.join(found, classes["rep"] == found["id"], "left").drop("id").join(links, F.col("rep") == links["id"], "left").select(
        F.col("same").alias("s"), F.expr("n - 1 + coalesce(links, 0)").alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    every = packed.select("id", "same").join(state, F.col("same") == F.col("s")).select(F.col("id").alias("i"), "n_links", "component_id")
    return rows.select("id").join(every, F.col("id") == F.col("i"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
