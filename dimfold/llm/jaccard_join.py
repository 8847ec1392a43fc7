"""Near-duplicate documents by exact n-gram Jaccard similarity: a grouped prefix join.

Two sets of n shingles with Jaccard >= t share at least ceil(t n) of them, so
they must meet within the first n - ceil(t n) + 1 shingles of any one global
order.  The order puts shingles from crowded hash buckets last, so passages that
very many documents share do not create candidates.

Documents with equal sets count as one.  Those with equal prefix and size form a
group, and only groups are compared:

1. each group meets, for every prefix shingle, just the group that holds the
   shingle earliest in its order - the one with the fewest rarities of its own,
   typically the original of its copies.  Verified links join groups into
   components, so that thousands of copies cost a handful of pairs each.
2. what still lies in different components and shares a prefix shingle is
   compared in full, group members included.  No link that joins components is lost.

Parity bitmaps bound the sets' difference exactly and remove most pairs before
texts are fetched; the rest are verified on whole texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.components import connected_components
from dimfold.llm.textblocks import blocks, mix, window_hashes, word_hashes

BUCKET_BITS = 21  # size of the table of bucket counts, whatever the corpus size
_PARTS = 32


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per row its sorted distinct shingle hashes; fewer words than ``width`` make one shingle."""
    for block in blocks(column):
        words, starts = word_hashes(block, lower=True)
        grams = window_hashes(words, width)
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a >= width:
                yield np.unique(grams[a:b - width + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else grams[:0]


def _bucket_levels(docs: DataFrame, width: int) -> np.ndarray:
    """Crowdedness (quarter steps of log2 of the count) of each shingle bucket; a table of fixed size."""
    size = 1 << BUCKET_BITS

    def count(batches):
        total = np.zeros(size, np.uint32)
        for batch in batches:
            for grams in _sets(batch.column(0), width):
                np.add.at(total, grams & np.uint64(size - 1), 1)
        yield pa.record_batch({"part": pa.array(range(_PARTS), pa.int32()),
                               "counts": [x.astype(np.uint32).tobytes() for x in np.split(total, _PARTS)]})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.uint64)
        for part, counts in total.items():
            level = np.round(4 * np.log2(counts + 1.0)).clip(0, 255).astype(np.uint8)
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "levels": [level.tobytes()]})

    rows = (docs.select("text").mapInArrow(count, "part int, counts binary")
            .repartition(_PARTS, "part").mapInArrow(add, "part int, levels binary").collect())
    return np.frombuffer(b"".join(bytes(r.levels) for r in sorted(rows, key=lambda r: r.part)) or bytes(size), np.uint8)


def _sketch(grams: np.ndarray) -> bytes:
    """Parity of the number of shingles per cell, about one cell a shingle (a power of two, at least 64)."""
    cells = 1 << max(6, int(len(grams) - 1).bit_length())
    odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) & (cells - 1), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _differ_at_least(a: bytes, b: bytes) -> int:
    """Lower bound of the symmetric difference; the longer bitmap folds onto the shorter exactly."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) ^ x).sum())


def _describe(docs: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    levels = docs.sparkSession.sparkContext.broadcast(_bucket_levels(docs, width))
    mask = np.uint64((1 << BUCKET_BITS) - 1)

    def describe(batches):
        for batch in batches:
            out = []
            for grams in _sets(batch.column(1), width):
                n = len(grams)
                order = np.sort((levels.value[grams & mask].astype(np.uint64) << np.uint64(55)) | (mix(grams) >> np.uint64(9)))
                prefix = order[:n - -(-threshold.numerator * n // threshold.denominator) + 1] if n else order
                out.append((n, hashlib.blake2b(grams.tobytes(), digest_size=16).digest(),
                            hashlib.blake2b(prefix.tobytes(), digest_size=16).digest(),
                            _sketch(grams) if n else b"", prefix.astype(np.int64)))
            n, same, head, sketch, prefix = zip(*out) if out else ([],) * 5
            yield pa.record_batch({
                "id": batch.column(0), "n": pa.array(n, pa.int64()), "same": pa.array(same, pa.binary()),
                "head": pa.array(head, pa.binary()), "sketch": pa.array(sketch, pa.binary()),
                "prefix": pa.array(prefix, pa.list_(pa.int64()))})

    return docs.mapInArrow(describe, "id long, n long, same binary, head binary, sketch binary, prefix array<long>")


def _near(a: str, b: str, t: Fraction) -> F.Column:
    """Sizes allow the threshold, given that the first common prefix shingle stands at positions ap and bp."""
    num, den = t.numerator, t.denominator
    return F.expr(f"{den + num} * least({a}n - {a}p, {b}n - {b}p) >= {num} * ({a}n + {b}n)")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, t: Fraction, width: int) -> DataFrame:
    """Of candidate pairs (a, b), those whose Jaccard similarity reaches the threshold."""
    num, den = t.numerator, t.denominator

    def close(batches):
        for batch in batches:
            an, bn, sa, sb = (batch.column(i).to_pylist() for i in (2, 3, 4, 5))
            keep = [(den + num) * _differ_at_least(p, q) <= (den - num) * (n + m) for n, m, p, q in zip(an, bn, sa, sb)]
            yield pa.record_batch({k: batch.column(i).filter(pa.array(keep, pa.bool_())) for i, k in enumerate("ab")})

    def similar(batches):
        for batch in batches:
            for i in range(0, len(batch), 64):
                part = batch.slice(i, 64)
                keep = []
                for x, y in zip(_sets(part.column(2), width), _sets(part.column(3), width)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(den * common >= num * (len(x) + len(y) - common))
                yield pa.record_batch({k: part.column(j).filter(pa.array(keep, pa.bool_())) for j, k in enumerate("ab")})

    def attach(pairs, table, *names):
        for side in "ab":
            pairs = pairs.join(table.select(F.col("id").alias(side), *(F.col(n).alias(side + n) for n in names)), side)
        return pairs.select("a", "b", *(s + n for n in names for s in "ab"))

    close_pairs = attach(pairs, sets, "n", "sketch").mapInArrow(close, "a long, b long").checkpoint()
    return attach(close_pairs, docs, "text").mapInArrow(similar, "a long, b long").checkpoint()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: Fraction = Fraction(4, 5), width: int = 5) -> DataFrame:
    """One row (id, n_shingles, component_id) per document.

    Documents link when their sets of distinct ``width``-word shingles (A-Z
    lower-cased) have a Jaccard similarity of at least ``threshold``;
    ``component_id`` is the smallest id reachable over links.  A text of fewer
    words is one shingle; null and wordless texts have none and link with
    nothing.  Ids are unique longs.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    every = _describe(docs, threshold, width).checkpoint()
    known = every.filter("n > 0")
    copies = known.groupBy("n", "same").agg(F.min("id").alias("rep"))
    sets = known.join(copies.select(F.col("rep").alias("id")), "id", "left_semi").select("id", "n", "head", "sketch", "prefix")

    def tokens(groups):  # (token, group id, n, position), tokens of one group only left out
        rows = groups.select("g", "n", F.posexplode("prefix").alias("p", "token"))
        shared = rows.groupBy("token").agg(F.count("*").alias("c")).filter("c > 1").select("token")
        return rows.join(shared, "token")

    heads_of = sets.select("id", "n", "head").checkpoint()
    groups = heads_of.groupBy("n", "head").agg(F.min("id").alias("g"))
    led = sets.join(groups.select(F.col("g").alias("id")), "id", "left_semi").withColumnRenamed("id", "g")
    postings = tokens(led).checkpoint()
    centre = postings.groupBy("token").agg(F.min(F.struct("p", "g", "n")).alias("c")).select(
        "token", F.col("c.p").alias("cp"), F.col("c.g").alias("cg"), F.col("c.n").alias("cn"))
    stars = postings.select("token", "g", F.col("n").alias("gn"), F.col("p").alias("gp")).join(centre, "token").filter(
        F.col("g") != F.col("cg")).filter(_near("g", "c", threshold))
    within = heads_of.join(groups, ["n", "head"]).filter("id != g")
    pairs = stars.select(F.col("g").alias("a"), F.col("cg").alias("b")).union(within.select("id", "g")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = _verified(pairs, known, docs, threshold, width)
    found = connected_components(links.toDF("u", "v"))

    # groups split by component; those that meet a different component on a token are compared in full
    labelled = heads_of.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")).checkpoint()
    parts = labelled.groupBy("n", "head", "component").agg(F.min("id").alias("part"))
    member = labelled.select("id", "n", "head", "component").join(
        parts.withColumn("h2", F.col("head")).select("n", "head", "component", "part"), ["n", "head", "component"]).select("part", "id")
    heads = parts.join(groups, ["n", "head"]).select("g", F.col("part").alias("id"), "component").checkpoint()
    open_rows = postings.join(heads, "g").select("token", F.col("id").alias("part"), "component", "n", "p")
    sized = open_rows.groupBy("token", "component").agg(F.count("*").alias("c"))
    main = sized.groupBy("token").agg(F.max(F.struct("c", "component")).alias("top"), F.count("*").alias("k")).filter("k > 1").select(
        "token", F.col("top.component").alias("main"))
    mixed = open_rows.join(main, "token").checkpoint()
    minor = mixed.filter("component != main").select("token", *(F.col(c).alias("a" + c) for c in ("part", "component", "n", "p")))
    other = mixed.select("token", "main", *(F.col(c).alias("b" + c) for c in ("part", "component", "n", "p")))
    meet = minor.join(other, "token").filter(
        "acomponent != bcomponent and (bcomponent = main or apart < bpart)").filter(_near("a", "b", threshold))
    inside = [heads.select("g", F.col("id").alias(s + "part"), F.col("component").alias(s + "component")) for s in "ab"]
    inside = inside[0].join(inside[1], "g").filter("acomponent != bcomponent and apart < bpart")
    meet = meet.select("apart", "bpart").union(inside.select("apart", "bpart")).distinct()
    expanded = meet.join(member.toDF("apart", "a"), "apart").join(member.toDF("bpart", "b"), "bpart").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _verified(expanded, known, docs, threshold, width)
    final = connected_components(links.union(more).toDF("u", "v"))

    # the class of equal sets, then the component of its representative
    label = copies.join(final.withColumnRenamed("id", "rep"), "rep", "left").select(
        "n", "same", F.coalesce("component", "rep").alias("component"))
    return every.select("id", "n", "same").join(label, ["n", "same"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
