"""Quality rules with thresholds that adapt to each language and source.

Every text is measured once.  Mergeable quantile sketches of the measures, one per
language and source, replace fixed cut-offs: a text is rejected when a measure
lies far outside the middle half of its own group.  The fewer texts a source has in
a language, the more the quartiles of that whole language, from the merged
sketches, weigh in its own.

A sketch counts values in cells whose borders grow by a fixed ratio (DDSketch).
Its quantiles are off by at most that ratio, and adding up counts in any order
gives the same sketch, so a rerun gives every text the same verdict.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimfold.llm.spread import join_spread
from dimfold.llm.textblocks import WORD_CHARACTER, blocks, byte_flags, window_hashes, word_hashes

WINDOW = 8
SYMBOLS = byte_flags(b"#*$%&|<>")
_CAPITALS = byte_flags(bytes(range(65, 91)))
_LINE_SPACE = b" \t\n\x0b\x0c\r"

# measure: (expression, least width of the middle half that counts, is a low value bad too)
MEASURES = {
    "symbol_share": ("n_symbols / n_words", 0.05, False),
    "repeat_share": ("n_repeat_words / n_words", 0.07, False),
    "stutter_share": ("n_stutters / n_words", 0.05, False),
    "dup_line_share": ("n_dup_lines / n_lines", 0.1, False),
    "capital_share": ("n_capitals / word_chars", 0.05, False),
    "word_length": ("word_chars / n_words", 0.5, True),
}
FENCE = 4.0  # widths of the middle half beyond it at which a text is rejected
RATIO = 1.01  # from one border of a sketch's cells to the next
LANGUAGE_TEXTS = 200  # so many texts of a source in a language weigh as much as the whole language

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stutters")


def _repeated(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per row, words inside windows of ``WINDOW`` words that the row holds more than once."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    grams = window_hashes(words, WINDOW)
    whole = rows[:len(grams)] == rows[WINDOW - 1:] if len(grams) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    keys = grams[at] ^ (rows[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(at), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    edge = np.zeros(len(words) + 1, np.int32)
    np.add.at(edge, at[again], 1)
    np.add.at(edge, at[again] + WINDOW, -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    return total[starts[1:]] - total[starts[:-1]]


def _stutters(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per row, words equal to the one before."""
    same = np.zeros(len(words) + 1, np.int64)
    same[1:-1] = words[1:] == words[:-1]
    same[starts[:-1]] = 0
    total = np.concatenate([[0], np.cumsum(same)])
    return total[starts[1:]] - total[starts[:-1]]


def measure(docs: DataFrame, keep: list[str], text_col: str) -> DataFrame:
    """``keep`` columns plus the counts of ``_COUNTS`` (long) for every whole text; null counts as empty."""
    def count(batches):
        for batch in batches:
            found: list[list[np.ndarray]] = [[] for _ in _COUNTS]
            for block in blocks(batch.column(batch.num_columns - 1)):
                words, starts = word_hashes(block, lower=False)
                lines = [[x for x in block.text(i).split(b"\n") if x.strip(_LINE_SPACE)] for i in range(len(block))]
                n_lines = np.array([len(x) for x in lines])
                for out, x in zip(found, (np.diff(starts), block.count(WORD_CHARACTER[block.data]), block.count(SYMBOLS[block.data]),
                                          n_lines - [len(set(x)) for x in lines], _repeated(words, starts), n_lines,
                                          block.count(_CAPITALS[block.data]), _stutters(words, starts))):
                    out.append(x)
            yield pa.record_batch({c: batch.column(i) for i, c in enumerate(keep)} | {
                c: pa.array(np.concatenate(x) if x else [], pa.int64()) for c, x in zip(_COUNTS, found)})

    kept = docs.select(*keep)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"{c} long" for c in _COUNTS])
    return docs.select(*keep, F.col(text_col).cast("binary").alias("__text")).mapInArrow(count, schema)


def sketches(values: DataFrame, groups: list[str]) -> DataFrame:
    """Per group, measure and cell, the number of texts ``n``; ``value`` is the cell's upper border, 0 for zeros."""
    measures = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in MEASURES)))
    border = F.when(F.col("v") > 0, F.pow(F.lit(RATIO), F.ceil(F.log("v") / float(np.log(RATIO))))).otherwise(0.0)
    return values.select(*groups, measures.alias("m")).select(*groups, "m.*").groupBy(*groups, "measure", border.alias("value")).agg(F.count("*").alias("n"))


def quartiles(cells: DataFrame, groups: list[str]) -> DataFrame:
    """Per group and measure: lower and upper quartile of its sketch, and the number of texts."""
    group = Window.partitionBy(*groups, "measure")
    return cells.withColumns({"up_to": F.sum("n").over(group.orderBy("value")), "texts": F.sum("n").over(group)}).groupBy(*groups, "measure").agg(
        *(F.min(F.when(F.col("up_to") >= q * F.col("texts"), F.col("value"))).alias(name) for name, q in (("low", 0.25), ("high", 0.75))),
        F.first("texts").alias("texts"))


def rate_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """One row per document: id, the counts, base_failed, kept, and failed (names of the measures that reject it).

    ``base_failed``: under 20 words, or over 30 % of them in repeated 8-word
    windows.  Other texts set and meet the thresholds of their language and
    source; null is a group of its own.  Null and empty texts fail the base rule.
    """
    lang, source = group_cols
    rows = measure(docs.select(F.col(id_col).alias("id"), F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"), text_col),
                   ["id", "lang", "source"], text_col)
    rows = rows.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")).checkpoint()
    values = rows.withColumns({m: F.when(~F.col("base_failed"), F.expr(e).cast("double")) for m, (e, _, _) in MEASURES.items()})
    cells = sketches(values.filter("not base_failed"), ["lang", "source"]).checkpoint()
    merged = cells.groupBy("lang", "measure", "value").agg(F.sum("n").alias("n"))
    whole = quartiles(merged, ["lang"]).select(F.col("lang").alias("of"), F.col("measure").alias("by"), F.col("low").alias("all_low"), F.col("high").alias("all_high"))
    blended = quartiles(cells, ["lang", "source"]).join(whole, F.col("lang").eqNullSafe(F.col("of")) & (F.col("measure") == F.col("by"))).withColumn(
        "own", F.col("texts") / (F.col("texts") + LANGUAGE_TEXTS))
    limits = blended.groupBy("lang", "source").agg(
        *(F.max(F.when(F.col("measure") == m, F.expr(f"own * {n} + (1 - own) * all_{n}"))).alias(f"{m}_{n}") for m in MEASURES for n in ("low", "high")))
    joined = join_spread(values, limits, ["lang", "source"], "id", "left")
    failed = []
    for m, (_, least, both) in MEASURES.items():
        reach = f"{FENCE} * greatest({m}_high - {m}_low, {least})"
        failed.append(F.expr(f"if({m} > {m}_high + {reach}" + f" or {m} < {m}_low - {reach}" * both + f", '{m}', null)"))
    return joined.withColumn("failed", F.array_compact(F.array(*failed))).select(
        F.col("id").alias(id_col), *_COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed")
