"""Repeated passages against a plain lookup of every run of words."""

import random
import re

from dimfold.llm.line_dedup import _fingerprints, remove_repeated_lines


def _later_copies(texts, least):
    """Positions (id, i) of the words inside a run of ``least`` words that stands earlier, by plain lookup of every run."""
    seen, later = set(), set()
    for i in sorted(texts):
        words = texts[i].split()
        for s in range(len(words) - least + 1):
            run = tuple(words[s:s + least])
            if run in seen:
                later |= {(i, s + k) for k in range(least)}
            seen.add(run)
    return later


def _check_all(spark, texts):
    later = _later_copies(texts, 50)
    assert later
    rows = remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id].split()
        assert r.text.split() == [w for k, w in enumerate(words) if (r.doc_id, k) not in later]
        assert r.words_removed == len(words) - len(r.text.split())
        # lines that keep all their words stay lines of their own
        lines, whole, gone, at = texts[r.doc_id].split("\n"), [], 0, 0
        for line in lines:
            cut = [(r.doc_id, k) in later for k in range(at, at + len(line.split()))]
            whole += [line.strip()] * (bool(cut) and not any(cut))
            gone += bool(cut) and all(cut)
            at += len(cut)
        left = r.text.split("\n") if r.text else []
        assert gone <= r.lines_removed == len(lines) - len(left)
        rest = iter(left)
        assert all(any(x == y.strip() for y in rest) for x in whole)


def test_every_later_copy_goes_and_nothing_else(spark):
    rng = random.Random(5)
    # made-up lines of 3 to 12 words; passages share parts with each other, so a gram may stand alone elsewhere
    pool = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(3, 12))) for _ in range(60)]
    texts = {}
    for i in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(50)
            parts += pool[at:at + rng.randint(1, 14)]
            parts.append(f"only here {i} {rng.random()}")
        texts[i] = "\n".join(parts)
    _check_all(spark, texts)


def test_passages_may_start_and_end_inside_lines(spark):
    rng = random.Random(6)
    # made-up stream of words, cut anywhere and broken into lines anew in every text
    pool = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = {}
    for i in range(80):
        words = []
        for k in range(rng.randint(1, 4)):
            at = rng.randrange(350)
            words += [f"own{i}x{k}x{n}" for n in range(rng.randint(0, 9))] + pool[at:at + rng.randint(40, 90)]
        texts[i] = "".join(w + rng.choice(["\n", *[" "] * 9]) for w in words)
    texts[80] = "same " * 70 + "end"
    _check_all(spark, texts)


def test_a_cut_inside_a_line_keeps_the_rest_of_the_line(spark):
    passage = " ".join(f"p{k}" for k in range(55))  # made-up passage
    texts = [(0, f"a b {passage} c"), (1, f"one\ntwo {passage} three\nfour"), (2, f"five\n{passage} six"), (3, f"seven {passage}\neight"), (4, f" {passage} nine")]
    rows = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [rows[i].text for i in range(5)] == [texts[0][1], "one\ntwo three\nfour", "five\nsix", "seven\neight", " nine"]
    assert [(rows[i].lines_removed, rows[i].words_removed) for i in range(3)] == [(0, 0), (0, 55), (0, 55)]


def test_a_gram_that_stands_alone_hides_no_passage(spark):
    lines = [" ".join(f"p{i}x{k}" for k in range(9)) for i in range(8)]  # made-up passage of 72 words
    texts = [(n, "\n".join(["lone", *lines[n:n + 3], "end"])) for n in range(6)]
    texts += [(10, "\n".join(["first", *lines])), (11, "\n".join(["second", *lines, "last"]))]
    rows = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[11].text == "second\nlast"
    assert all(rows[i].lines_removed == 0 for i in [*range(6), 10])


def test_fingerprints_hash_words_once_and_are_compiled(spark):
    plan = _fingerprints(spark.createDataFrame([(0, "a b")], "id long, text string"), 50)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\*\(\d+\) Generate", plan)  # the star marks compiled steps
    assert plan.count("split(") == 1
