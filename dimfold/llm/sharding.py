"""Cuts a table into shards of nearly equal bytes without splitting equal texts.

Equal texts form an atomic group.  Groups are ordered by a hash of the text; the
order is cut into contiguous shards so that the largest is as small as possible:
a binary search finds the least capacity at which filling shards greedily needs
no more than the number wanted.  The sizes are summed up over ``CELLS`` cells of
the hash, a table that does not grow with the input, so cuts fall between cells.
Built from DataFrame functions only.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 16
_SLOT_PARTS = 1024


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Starts of the second and later shards for the smallest feasible capacity."""
    ends = list(accumulate(sizes, initial=0))

    def cuts(capacity: int) -> list[int] | None:
        out, at = [], 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            if at >= len(sizes):
                return out
            out.append(at)
        return None

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if cuts(middle) is not None else (middle + 1, high)
    return cuts(low) or []


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 1; ``slot`` numbers a shard's
    documents from 0 without gaps.  A null text counts as an empty one.  A group
    of equal texts larger than a fair share makes its shard that much larger.
    Ids are unique.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell")).checkpoint()
    cells = sorted(rows.groupBy("cell").agg(F.sum("size").alias("size")).collect())  # at most 2^CELL_BITS rows
    shard = F.lit(0)
    for cut in minimax_cuts([c.size for c in cells], shards):
        shard = shard + (F.col("cell") >= cells[cut].cell).cast("int")
    placed = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(_SLOT_PARTS)).cast("int"))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).drop("n")
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id")) - 1
    return placed.withColumn("place", place).join(F.broadcast(before), ["shard", "part"]).select(  # shards x _SLOT_PARTS rows
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
