"""Removes passages that repeat, within or across documents, by winnowing word hashes.

A passage may start and end anywhere in a line.  Of every ``least_words / 2``
words in a row the one with the smallest hash is an anchor, and the words from
there on, as many as surely still lie inside a run of ``least_words``, are its
fingerprint.  So two equal runs have an equal fingerprint at the same place, and
only runs around repeated fingerprints are compared as a whole.  Each run that
stands earlier (by id, then position) is cut; runs that overlap make up the whole
passage, word by word.  Built from DataFrame functions only.

Most fingerprints stand alone and most documents repeat nothing.  A bit filter of
fixed size keeps those out of the shuffles; it lets every true match pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = r"' \t\n\u000B\u000C\r'"
_BETWEEN = r"'(?<=[ \\t\\n\\x0B\\f\\r])(?=[^ \\t\\n\\x0B\\f\\r])'"
SLOTS = 1 << 25  # bits of a filter, 2 ** 19 broadcast rows of 64 bits each
_HASHES = rf"transform(split(trim(BOTH {_SPACE} FROM text), '[ \\t\\n\\x0B\\f\\r]+'), x -> xxhash64(x))"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _stored(rows: DataFrame) -> DataFrame:
    """The rows as a table in the checkpoint folder, where they take a third of a checkpoint's space."""
    spark = rows.sparkSession
    folder = f"{spark.sparkContext.getCheckpointDir()}/passages-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _flagged(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Adds __maybe: true if the value is among the members, and for few others.  With very many members it is true for more."""
    bits = members.select(F.expr(f"pmod(xxhash64(`{column}`), {SLOTS})").alias("s")).groupBy(F.expr("s div 64").alias("__slots")).agg(
        F.expr("bit_or(shiftleft(1L, int(s % 64)))").alias("__bits"))
    slot = f"pmod(xxhash64(`{column}`), {SLOTS})"
    return rows.join(F.broadcast(bits), F.expr(f"{slot} div 64") == F.col("__slots"), "left").withColumn(
        "__maybe", F.expr(f"coalesce(getbit(__bits, int({slot} % 64)) = 1, false)")).drop("__slots", "__bits")


def _likely_in(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    return _flagged(rows, column, members).filter("__maybe").drop("__maybe")


def _fingerprints(docs: DataFrame, least_words: int) -> DataFrame:
    """(id, f, t, gram, block): the runs that start at words f to t hold one anchor; its fingerprint, and the hash of all their words.

    Only the hashing of single words is a lambda function, which Spark interprets.  The
    rest works on one row per word, which it compiles and never stores.  The last few runs
    up to t may have the next anchor already.
    """
    ahead = max(1, least_words // 2)
    # the anchor stays while neither the word that leaves nor the one that enters is the least
    others = f"array_min(slice(h, f + 1, {ahead - 1}))"
    same = f"coalesce(get(h, f - 1) > {others} and get(h, f + {ahead - 1}) >= {others}, false)"
    window = f"slice(h, f + 1, {ahead})"
    # an outer explode, since Spark would hash the words twice to leave out empty texts
    words = docs.select("id", F.expr(_HASHES).alias("h")).select("id", "h", F.posexplode_outer("h").alias("f", "x"))
    anchors = words.filter(f"f <= size(h) - {least_words} and not {same}").select(
        "id", "h", "f", F.expr(f"f + int(array_position({window}, array_min({window}))) - 1").alias("m"))
    return anchors.select("id", "f", F.expr(f"least(m, size(h) - {least_words})").alias("t"),
                          F.expr(f"xxhash64(slice(h, m + 1, {least_words - ahead + 1}))").alias("gram"),
                          F.expr(f"xxhash64(m - f, slice(h, f + 1, least(m, size(h) - {least_words}) - f + {least_words}))").alias("block"))


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Documents (id, text) -> (id, runs): first and last word, from 0, of each passage whose words all stand earlier elsewhere.

    A block that stands earlier as a whole is a later copy.  Run by run only the
    others are compared, among which is the first place of every run.
    """
    prints = _stored(_fingerprints(docs, least_words))
    shared = _stored(prints.groupBy("gram").agg(F.count("*").alias("c")).filter("c > 1").select("gram"))
    places = _stored(_likely_in(prints, "gram", shared).join(shared, "gram", "left_semi").select("id", "f", "t", "gram", "block"))
    blocks = places.groupBy("block").agg(F.min(F.struct("id", "f")).alias("first"), F.count("*").alias("c")).filter("c > 1").select("block", "first")
    places = _stored(places.join(blocks, "block", "left").select("id", "f", "t", "gram", F.coalesce(F.struct("id", "f") != F.col("first"), F.lit(False)).alias("copied")))
    # a fingerprint of which one place is left stood in equal blocks only
    kept = places.filter("not copied")
    mixed = kept.groupBy("gram").agg(F.count("*").alias("c")).filter("c > 1")
    single = _stored(kept.join(mixed, "gram", "left_semi").groupBy("id").agg(F.collect_list(F.struct("f", "t")).alias("places")))
    words = _likely_in(docs, "id", single).join(single, "id").select("id", "places", F.expr(_HASHES).alias("h"))
    starts = words.select("id", "h", F.explode("places").alias("p")).select("id", "h", F.explode(F.expr("sequence(p.f, p.t)")).alias("f"))
    windows = _stored(starts.select("id", "f", F.expr(f"xxhash64(slice(h, f + 1, {least_words}))").alias("run")))
    first = windows.groupBy("run").agg(F.min(F.struct("id", "f")).alias("first"), F.count("*").alias("c")).filter("c > 1").select("run", "first")
    later = windows.join(first, "run").filter(F.struct("id", "f") != F.col("first")).select("id", "f", F.col("f").alias("t"))
    found = later.union(places.filter("copied").select("id", "f", "t")).groupBy("id").agg(
        F.array_sort(F.collect_list("f")).alias("f"), F.array_sort(F.collect_list("t")).alias("t"))
    # a passage ends where as many runs have ended as have begun
    return found.select("id", F.expr(f"""
        zip_with(filter(f, (x, i) -> i = 0 or x > get(t, i - 1) + {least_words}),
                 filter(t, (x, i) -> i = size(t) - 1 or get(f, i + 1) > x + {least_words}),
                 (x, y) -> struct(x as f, y + {least_words - 1} as t))""").alias("runs"))


def _without(text: str, runs: str) -> str:
    """SQL for the text without these runs of words.  Of the white space on both sides of a cut, that with more line ends stays."""
    line_ends = "length({0}) - length(replace({0}, '\\n', ''))".format
    kept = f"array_join(slice(words, if(i = 0, 0, get(runs, i - 1).t + 1) + 1, r.f - if(i = 0, 0, get(runs, i - 1).t + 1)), '')"
    before, after = (f"substring({x}, length(rtrim({_SPACE}, {x})) + 1)" for x in ("left", "get(words, r.t)"))
    gap = _let("b", before, _let("e", after, f"if(r.t = size(words) - 1 or {line_ends('e')} > {line_ends('b')}, e, b)"))
    parts = f"transform(runs, (r, i) -> {_let('left', kept, f'''if(left = '', '', concat(rtrim({_SPACE}, left), {gap}))''')})"
    rest = "array_join(slice(words, element_at(runs, -1).t + 2, size(words)), '')"
    body = _let("runs", runs, _let("words", f"split(ltrim({_SPACE}, {text}), {_BETWEEN})", f"concat(array_join({parts}, ''), {rest})"))
    return f"concat(substring({text}, 1, length({text}) - length(ltrim({_SPACE}, {text}))), {body})"


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50) -> DataFrame:
    """All rows and columns of ``docs`` with later copies of repeated passages cut from the text, plus lines_removed and words_removed (long).

    A document keeps its row even if no word is left.  Null texts stay null.
    Ids are unique longs.  Columns of these two names, as from a run before, are replaced.
    """
    docs = docs.drop("lines_removed", "words_removed")
    runs = _stored(repeated_runs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), least_words).select(
        F.col("id").alias(id_col), F.col("runs").alias("__runs")))
    flagged = _flagged(docs, id_col, runs)
    found = runs.select(F.col(id_col).alias("__id"), "__runs")
    cut = F.when(F.col("__runs").isNull(), F.col(text_col)).otherwise(F.expr(_without(f"`{text_col}`", "__runs")))
    joined = flagged.filter("__maybe").join(found, F.col(id_col) == F.col("__id"), "left").withColumn("__cut", cut)
    lines = F.size(F.split(text_col, "\n")) - F.when(F.col("__cut") == "", 0).otherwise(F.size(F.split("__cut", "\n")))
    words = F.expr("aggregate(__runs, 0L, (n, r) -> n + r.t - r.f + 1)")
    none = F.lit(0).cast("long")
    changed = joined.select(
        *(F.col("__cut").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns),
        F.when(F.col("__runs").isNull(), 0).otherwise(lines).cast("long").alias("lines_removed"),
        F.coalesce(words, none).alias("words_removed"))
    return changed.union(flagged.filter("not __maybe").select(*(F.col(f"`{c}`") for c in docs.columns), none.alias("lines_removed"), none.alias("words_removed")))
