"""The grouped prefix join against comparing every pair of texts."""

import random
import re
from collections import defaultdict
from itertools import combinations

from dimfold.llm.jaccard_join import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in {p for ids in holders.values() for p in combinations(sorted(ids), 2)}:
        common = len(sets[a] & sets[b])
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            x, y = sorted((root(a), root(b)))
            label[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_random_edits_ties_and_odd_texts(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [f"p{i}" for i in range(40)]
    rows = [(900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "ONE  two"), (905, "one two three"), (906, "é x É x"), (907, "x " * 3000), (908, "x " * 9)]
    for base in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(20, 120))] + passage * (base % 2)
        for copy in range(8):
            edited = [rng.choice(vocabulary) if rng.random() < 0.012 * copy else w for w in words]
            rows.append((base * 10 + copy, " ".join(edited)))
    df = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n int, prefix string")
    assert result(near_duplicates(df)) == brute(rows)


def test_empty_table(spark):
    df = near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert df.columns == ["doc_id", "n_shingles", "component_id"] and df.count() == 0


def test_given_documents(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/documents.parquet").dropDuplicates(["doc_id"])
    df = df.checkpoint()
    assert result(near_duplicates(df)) == brute([(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()])
