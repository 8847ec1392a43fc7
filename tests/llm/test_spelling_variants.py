"""Spelling variants against a plain comparison of every word with all its one-letter edits."""

import random

from dimfold.llm.spelling_variants import spelling_variants, word_counts

LETTERS = "abcé"


def _edited(word, rng):
    at, kind = rng.randrange(len(word)), rng.randrange(3)
    return word[:at] + (rng.choice(LETTERS) if kind else "") + word[at + (kind != 1):]


def _one_edit_away(word):
    out = {word[:k] + word[k + 1:] for k in range(len(word))}
    out |= {word[:k] + c + word[k + gone:] for k in range(len(word) + 1) for c in LETTERS for gone in (0, 1)}
    return out - {word}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    # made-up words of few letters, so that many are near each other
    words = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(7, 16))) for _ in range(700)]
    words += [_edited(w, rng) for w in words for _ in range(2)]
    counts = {w: rng.choice([1, 2, 3, 5, 20, 30, 300, 4000]) for w in words if len(w) >= 7}
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: sorted((-counts[x], x) for x in _one_edit_away(w) if x in counts) for w in counts}
    form = {w: x[0][1] if x and -x[0][0] >= 10 * counts[w] else None for w, x in near.items()}
    assert sum(f is not None for f in form.values()) > 100
    assert found.keys() == counts.keys()
    for w, r in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert tuple(r) == (w, form[w], root, counts[w], len(near[w]), counts.get(form[w]))


def test_words_of_odd_texts(spark):
    texts = [None, "", "short words only", "Éclairé éclairé ECLAIRÉ", "a" * 5000, "hundreds,hundreds\nHundreds x1hundreds2", "hundredss ☃漢字漢字漢字漢字"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")  # a column named like one of the result
    assert {r.word: r.n for r in word_counts(docs).collect()} == {"Éclairé": 1, "éclairé": 1, "eclairÉ": 1, "a" * 5000: 1, "hundreds": 4, "hundredss": 1}
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0
    assert [r.word for r in spelling_variants(word_counts(docs)).collect()] == ["hundreds"]
