"""Groups spelling variants: words one edit apart, and the far more frequent word each is likely meant to be.

Words are found through a variable-length gram index.  Grams that stand in many
words are kept in a dictionary with their counts; a word, between two marks, is cut
into the longest dictionary grams that start at each of its letters.  For every
gram it is known which edits can't affect it: the cut looked only at letters before
the edit, or no gram that reaches over the edit could cover it.  So a word looks
up just two grams, the rarest pair of which one outlives any edit, in the lists of
words as long as itself or longer by one.  What shares a list is compared as a whole.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LETTERS = 7
RUNS = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
LOWER = bytes(c + 32 * (65 <= c <= 90) for c in range(256))
LONGEST = 6  # letters of a gram
LIST = 2000  # words of a list that one task compares with each other


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): words of at least seven letters, A-Z lower-cased, with their occurrences.  A null text has none."""
    def count(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(RUNS.findall((text.as_py() or b"").translate(LOWER).decode(errors="replace")))
            yield pa.record_batch({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(
        count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_dictionary(words: DataFrame, sample: int = 200_000, rare: int = 20_000) -> tuple[dict[str, int], int]:
    """Grams that stand in more than one of ``rare`` words, with their counts, and how many words were counted.

    It is fitted to at most ``sample`` words, and so is bounded.  It decides how
    much is compared, never what is found.
    """
    def count(batches):
        found = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                marked = f"^{word}$"
                found.update({marked[i:i + q] for q in range(2, LONGEST + 1) for i in range(len(marked) - q + 1)})
        yield pa.record_batch({"gram": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    some = words.select("word").orderBy(F.xxhash64("word")).limit(sample).checkpoint()
    size = some.count()
    often = some.mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")).filter(F.col("n") > size / rare)
    return {r.gram: r.n for r in often.collect()}, size


def longest_gram(letters: int) -> int:
    """Two grams of this length fit side by side into a word with its marks, so an edit spares one."""
    return min(LONGEST, (letters + 2) // 2)


def cut(marked: str, longest: int, often: dict[str, int]) -> list[tuple[int, int, int, int]]:
    """Variable-length grams (start, end, first, last) of a marked word; edits of letters ``first`` or later, or ``last`` or earlier, spare it."""
    grams, covered, seen = [], 0, 0
    for i in range(len(marked) - 1):
        end = i + 2
        while end < min(i + longest, len(marked)) and marked[i:end + 1] in often:
            end += 1
        seen = max(seen, min(end + 1, i + longest))
        if end > covered:
            grams.append((i, end, seen, min(i - 1, end - 1 - longest)))
            covered = end
    return grams


def _key(marked: str, longest: int, start: int, end: int) -> str:
    """A gram with its distance from the nearer end of the word."""
    return f"{longest}<{start}{marked[start:end]}" if start + end < len(marked) else f"{longest}>{len(marked) - start}{marked[start:end]}"


def lookups(word: str, often: dict[str, int]) -> list[tuple[str, str]]:
    """Keys and grams under which every word one edit away, and not shorter, is listed."""
    marked, longest = f"^{word}$", longest_gram(len(word))
    grams = cut(marked, longest, often)
    left = [g for g in grams if g[0] + g[1] < len(marked)]
    right = [g for g in grams if g[0] + g[1] >= len(marked)]
    pairs = ((often.get(marked[a[0]:a[1]], 1) + often.get(marked[b[0]:b[1]], 1), a, b) for a in left for b in right if b[3] >= a[2] - 1)
    return [(_key(marked, longest, g[0], g[1]), marked[g[0]:g[1]]) for g in min(pairs)[1:]]


def listings(word: str, often: dict[str, int]) -> list[tuple[str, str]]:
    """Keys and grams under which words as long as this one, or shorter by one, look it up."""
    marked = f"^{word}$"
    return [(_key(marked, q, g[0], g[1]), marked[g[0]:g[1]])
            for q in {longest_gram(len(word)), longest_gram(len(word) - 1)} for g in cut(marked, q, often)]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n) -> (word, n, other, other_n): each word beside every other that differs by one letter inserted, deleted or replaced."""
    often, size = gram_dictionary(words)
    total = words.count()

    def rows(batches, looked_up: bool):
        for batch in batches:
            out = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for key, gram in (lookups if looked_up else listings)(word, often):
                    blocks = 1 + often.get(gram, 0) * total // (size * LIST)  # a long list is dealt to several tasks
                    if looked_up:
                        out += [(key, length, block, word, n) for length in (len(word), len(word) + 1) for block in range(blocks)]
                    else:
                        out.append((key, len(word), zlib.crc32(word.encode()) % blocks, word, n))
            columns = list(zip(*out)) or [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64()))],
                                  names=["key", "letters", "block", "word", "n"])

    schema = "key string, letters int, block int, word string, n long"
    ours = words.select("word", "n").mapInArrow(lambda b: rows(b, True), schema).alias("a")
    theirs = words.select("word", "n").mapInArrow(lambda b: rows(b, False), schema).alias("b")
    same_list = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("key", "letters", "block")]
    once = (F.length("a.word") < F.col("b.letters")) | (F.col("a.word") < F.col("b.word"))
    pairs = ours.join(theirs, [*same_list, once, F.levenshtein("a.word", "b.word", 1) == 1]).select(
        "a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct().checkpoint()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, form) -> (word, root), following forms to the last.  Each is ten times as frequent as the one before, so few steps remain."""
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ahead.filter("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.select("word", "root")


def spelling_variants(words: DataFrame, least: int = 2, times: int = 10) -> DataFrame:
    """(word, n) -> (word, form, root, n, n_near, form_n) for words that occur ``least`` times.

    ``form`` is the most frequent word one edit away (of equal ones the first in
    code point order), if it occurs at least ``times`` as often; ``root`` is where
    forms lead in the end, the word itself if it has none; ``n_near`` counts all
    words one edit away.  Words are distinct, of at least seven letters.
    """
    words = words.filter(F.col("n") >= least).select("word", "n").checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less")).withColumn("is_form", F.col("form_n") >= times * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(F.col("is_form"), F.col(c)).alias(c.split(".")[-1]) for c in ("best.form", "form_n"))).checkpoint()
    return found.join(_last_forms(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
