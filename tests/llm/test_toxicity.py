"""Toxicity: the automaton against edit distances, and the model on held-out texts."""

import random

from dimfold.llm.toxicity import TermFinder, edits_allowed, learn_toxicity, score_toxicity


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_finder_equals_edit_distances():
    rng = random.Random(1)

    def word(least, most):
        return "".join(rng.choice("abc") for _ in range(rng.randint(least, most)))

    terms = sorted({word(4, 11) + "$" for _ in range(12)} | {"cccc"})
    finder = TermFinder(terms)
    hits = 0
    for _ in range(6000):
        w = word(0, 13)
        near = [(d, t) for t in terms[:] if t.endswith("$") and (d := _distance(w, t[:-1])) <= edits_allowed(t)]
        expected = min(near)[::-1] if near else None
        if w.startswith("cccc") and (not near or min(near)[0]):
            expected = ("cccc", 0)
        assert finder.find(w) == expected
        hits += expected is not None
    assert hits > 100


def _texts(n, seed):
    """Made-up texts; insults make one toxic unless they are quoted.  The terms stand for real abuse."""
    rng = random.Random(seed)
    for i in range(n):
        words = [f"word{rng.randrange(400)}" for _ in range(rng.randint(20, 80))]
        kind = rng.choice(["clean"] * 9 + ["quoted"] + ["toxic"] * 3)
        for _ in range(rng.randint(1, 3) * (kind != "clean")):
            term = rng.choice(["blockhead", "nitwit", "dunderpate"])
            words.insert(rng.randrange(len(words)), f'he said "you {term}" yesterday' if kind == "quoted" else f"you are a {term}!")
        yield i, " ".join(words), int(kind == "toxic")


def test_model_tells_abuse_from_quotation_and_catches_misspellings(spark):
    known = spark.createDataFrame(list(_texts(3000, 1)), "id long, text string, toxic int")
    model = learn_toxicity(known.select("id", "text"), known.select("id", "toxic"))
    assert {"blockhead$", "nitwit$", "dunderpate$"} <= model.terms.keys()
    unseen = list(_texts(300, 2))
    odd = [(1000, "you are a blokhead and a nitwitt you dunderpste you", 0), (1001, None, 0), (1002, "", 0), (1003, "word1 " * 50_000, 0)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in unseen + odd], "doc_id long, text string, measures string")
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(score) == len(unseen) + len(odd)
    assert all((score[i] >= 0.5) == toxic for i, _, toxic in unseen)
    assert score[1000] > 0.5 > max(score[i] for i in (1001, 1002, 1003))


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for rows in ([], [(1, "some text", 0)], [(1, "some text", None), (2, None, 1)]):
        known = spark.createDataFrame(rows, "id long, text string, toxic int")
        model = learn_toxicity(known.select("id", "text"), known.select("id", "toxic"))
        assert all(0 <= r.score <= 1 for r in score_toxicity(docs, model).collect())
    assert score_toxicity(docs.limit(0), model).count() == 0
