"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target size in words, and each of its documents an expected
number of copies that falls with the document's size, so that a few very long
texts don't fill a small target.  The whole copies in it are certain.  For the
rest, documents are ranked by their random odds over their inclusion odds (order
sampling with a Pareto key) and taken in that order until the words are used up.
The random numbers are hashes of the ids, so a rerun takes the same documents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.spread import join_spread
from dimfold.llm.textblocks import blocks, word_counts

CELLS = 4096  # steps of the rank at which words are summed up before the exact cut


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Sources with their size -> plus target.

    Weights repeat over the sources in code point order, null last.  Targets
    share the total by weight but stop at ``most_repeats`` times the source's
    size; what is above goes to the others by weight, until none is above.
    That is one common level of words per weight, found in one pass over the
    sources in the order in which they fill up.  There is one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    share = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    return (
        sizes.withColumn("weight", share)
        .withColumn("cap", F.col("source_size") * most_repeats)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest))
        .withColumn("level", F.first(F.expr("if(full_at > level, level, null)"), ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").cast("double"))
        .select("source", "source_size", "target")
    )


def expected_copies(classes: DataFrame, targets: DataFrame, damping: float) -> DataFrame:
    """(source, class, words) of each size class -> plus source_size, target, expected copies of its documents, and missing.

    A class holds texts of up to twice its smallest size.  All documents get
    the whole copies that fit the target; from class to class, the odds of one more fall by ``2 ** damping``;
    over a source, copies times words add up to its target.  ``missing``: the
    source's words still to be sampled once all whole copies are taken.
    """
    source = Window.partitionBy("source")
    filling = source.orderBy("class")
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    return (
        classes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
        .withColumn("favour", F.pow(F.lit(2.0), -damping * F.col("class")))
        .withColumn("level", (F.col("target") - F.col("whole") * F.col("source_size") - F.coalesce(F.sum("words").over(before), F.lit(0))) / F.sum(F.col("favour") * F.col("words")).over(rest))
        .withColumn("level", F.first(F.expr("if(1 > level * favour, level, null)"), ignorenulls=True).over(source.orderBy("class").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("expected", F.col("whole") + F.coalesce(F.least(F.lit(1.0), F.col("level") * F.col("favour")), F.lit(1.0)))
        .withColumn("missing", F.col("target") - F.sum(F.floor("expected") * F.col("words")).over(source))
        .select("source", "class", "source_size", "target", "expected", "missing")
    )


def text_sizes(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """(id, source, size): words of each text; a null text has none."""
    def count(batches):
        for batch in batches:
            sizes = [n for block in blocks(batch.column(2)) for n in word_counts(block).tolist()]
            yield pa.record_batch({"id": batch.column(0), "source": batch.column(1), "size": pa.array(sizes, pa.int64())})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                       F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "id long, source string, size long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, damping: float = 0.5, seed: int = 0) -> DataFrame:
    """One row per document: id, source, size, source_size, target, expected, copies, taken (words, repeats counted).

    Whole documents only.  The sampled part of a source ends with the one further
    document whose size comes closest to the words still missing, if it brings
    the total nearer to the target.  Null is a source of its own; documents
    without words have no copies.  Ids are unique longs.  ``damping`` 0 treats
    documents of all sizes alike.
    """
    rows = text_sizes(docs, id_col, source_col, text_col).withColumn("class", F.expr("if(size = 0, 0, length(bin(size)))")).checkpoint()
    classes = rows.groupBy("source", "class").agg(F.sum("size").alias("words"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_repeats)
    ranked = (
        join_spread(rows, expected_copies(classes, targets, damping), ["source", "class"], "id")
        .withColumn("expected", F.expr("if(size = 0, 0D, expected)"))
        .withColumn("u", (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 12) + 0.5) / float(1 << 52))
        .withColumn("odds", F.expr("(expected - floor(expected)) / (1 - expected + floor(expected))"))
        .withColumn("rank", F.when(F.col("odds") > 0, F.expr("u / (u + (1 - u) * odds)")))
        .withColumn("cell", F.floor(F.col("rank") * CELLS))
        .drop("class", "u", "odds").checkpoint()
    )
    by_cell = ranked.filter("cell is not null").groupBy("source", "cell").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    edge = by_cell.withColumn("up_to", F.sum("words").over(Window.partitionBy("source").orderBy("cell"))).filter("up_to > missing").groupBy("source").agg(
        F.min(F.struct("cell", (F.col("missing") - F.col("up_to") + F.col("words")).alias("left"))).alias("edge")).select(
        "source", F.col("edge.cell").alias("edge"), "edge.left")
    at_edge = join_spread(ranked, edge, ["source"], "id", "left")
    inside = at_edge.filter("cell = edge").withColumn("sum", F.sum("size").over(
        Window.partitionBy("source", "cell").orderBy("rank", "id"))).filter("sum <= left").select("id", "source", "size").checkpoint()
    got = inside.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("got"))
    short = edge.join(got, F.col("source").eqNullSafe(F.col("of")), "left").select("source", F.expr("left - coalesce(got, 0)").alias("short"))
    last = (
        join_spread(at_edge.filter("cell >= edge").join(inside.select("id"), "id", "left_anti"), short, ["source"], "id")
        .filter("abs(size - short) < short")
        .groupBy("source").agg(F.min(F.struct(F.expr("abs(size - short)").alias("off"), "rank", "id")).alias("best")).select("best.id")
    )
    picked = inside.select("id").union(last).withColumn("picked", F.lit(1))
    return (
        at_edge.join(picked, "id", "left")
        .withColumn("copies", F.expr("floor(expected) + if(cell < edge or picked = 1 or (cell is not null and edge is null), 1, 0)").cast("long"))
        .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "expected", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
