"""Scores texts for toxicity by the abusive terms in them, misspelt ones included, and by what surrounds these.

A lexicon of terms, whole words and stems, is learnt from labelled texts.  It is
kept as a trie, which every word of a text is run through by a Levenshtein
automaton: the two are intersected step by step, so a word is given up as soon as no
term is within reach.  Spellings that labelled texts use harmlessly don't count.
The words around each find tell abuse from quotation, and how densely finds stand
tells abuse from chance.  A logistic model weighs these.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.textblocks import blocks, window_hashes, word_hashes

EDGES = ".,;:!?\"'()[]{}<>*#$%&|~`-_=+/\\“”„‘’«»…"  # stripped from words
QUOTES = frozenset("\"“”„«»")
SHORTEST_STEM = 4
NEARBY = 4  # words on either side of a term that are its context
WINDOW = 50  # words within which finds add up
LIFT = 6.0  # how much more often a term stands in toxic texts than in others
GAIN = 15.0  # toxic texts that hold a term, times the logarithm of that; less may be chance
TERMS = 1000


def edits_allowed(term: str) -> int:
    """Misspelt letters at which a term still counts.  A stem must stand as it is: its endings vary already."""
    return 0 if not term.endswith("$") or len(term) < 6 else 1 if len(term) < 10 else 2


class TermFinder:
    """Levenshtein automata run over a trie of terms; states are worked out when first needed and kept.

    A term is a word with `$` at its end, or a stem that words begin with.
    """

    def __init__(self, terms: list[str]):
        self.children, self.ends, self.reach = [{}], [None], [0]
        for term in terms:
            node, allowed = 0, edits_allowed(term)
            self.reach[0] = max(self.reach[0], allowed)
            for letter in term.rstrip("$"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], allowed)
            self.ends[node] = (term, allowed)
        self.numbers, self.states, self.steps = {}, [], []
        self.start = self._number({0: 0})

    def _number(self, places: dict[int, int]) -> int | None:
        """The number of the state that has come to these nodes of the trie with so many edits each."""
        open_ = list(places.items())
        while open_:  # letters left out of the word
            node, edits = open_.pop()
            for child in self.children[node].values():
                if edits < self.reach[child] and edits + 1 < places.get(child, math.inf):
                    places[child] = edits + 1
                    open_.append((child, edits + 1))
        key = frozenset(places.items())
        if not key:
            return None
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int | None:
        places = {}
        for node, edits in self.states[state]:
            options = [(node, edits + 1)]  # a letter too many
            options += [(child, edits + (own != letter)) for own, child in self.children[node].items()]
            for to, cost in options:
                if cost <= self.reach[to] and cost < places.get(to, math.inf):
                    places[to] = cost
        found = self.steps[state][letter] = self._number(places)
        return found

    def find(self, word: str) -> tuple[str, int] | None:
        """The term this word spells and its number of edits; the closest one, of equal ones the first in the alphabet."""
        state, steps, stem = self.start, self.steps, None
        for letter in word:
            state = steps[state][letter] if letter in steps[state] else self._step(state, letter)
            if state is None:
                return stem
            for node, edits in self.states[state]:
                if edits == 0 and self.ends[node] and not self.ends[node][0].endswith("$"):
                    stem = (self.ends[node][0], 0)
        ends = [(edits, self.ends[node][0]) for node, edits in self.states[state]
                if self.ends[node] and edits <= self.ends[node][1] and self.ends[node][0].endswith("$")]
        return min(ends)[::-1] if ends and (stem is None or min(ends)[0] == 0) else stem


def words_of(text: bytes | None) -> list[str]:
    """Lower-cased words as they stand, with what clings to them."""
    return (text or b"").decode(errors="replace").lower().split()


@dataclass
class ToxicityModel:
    """Terms with their weights, harmless spellings, weights of context words, and those of the logistic model."""

    terms: dict[str, float]
    harmless: frozenset[str] = frozenset()
    context: dict[str, float] | None = None
    weights: tuple[float, ...] = ()

    def finder(self) -> TermFinder:
        return TermFinder(sorted(self.terms))

    def finds(self, texts: list[list[str]], finder: TermFinder) -> list[list[tuple[int, str, str, int]]]:
        """Per text: position, spelling, term and edits of each find."""
        known = {}
        for raw in set().union(*texts):
            word = raw.strip(EDGES)
            if word and (found := finder.find(word)) and not (found[1] and word in self.harmless):
                known[raw] = (word, *found)
        return [[(i, *known[w]) for i, w in enumerate(words) if w in known] if not known.keys().isdisjoint(words) else [] for words in texts]

    def surroundings(self, words: list[str], at: int) -> set[str]:
        """Words near a find, and whether it stands in quotation marks."""
        before, after = words[max(0, at - NEARBY):at], words[at + 1:at + 1 + NEARBY]
        opened = any(w[0] in QUOTES for w in [*before, words[at]])
        closed = any(not QUOTES.isdisjoint(w[1:]) for w in [words[at], *after])
        return {w.strip(EDGES) for w in before + after} - {""} | ({"\""} if opened and closed else set())

    def measures(self, words: list[str], finds: list[tuple[int, str, str, int]]) -> list[float]:
        """What the logistic model weighs: a constant, finds as they are and misspelt, their density, the densest window, and the context."""
        if not finds:
            return [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
        at = np.array([f[0] for f in finds])
        strength = np.array([self.terms[f[2]] * 0.5 ** f[3] for f in finds])
        total = np.concatenate([[0.0], np.cumsum(strength)])
        densest = (total[np.searchsorted(at, at + WINDOW)] - total[:-1]).max()
        near = [sum(self.context.get(w, 0.0) for w in self.surroundings(words, f[0])) for f in finds] if self.context else [0.0]
        exact = sum(f[3] == 0 for f in finds)
        return [1.0, math.log1p(exact), math.log1p(len(finds) - exact), math.log1p(100 * total[-1] / len(words)), math.log1p(densest), float(np.mean(near))]


def _one_of_each_copy(texts: DataFrame) -> DataFrame:
    """(text, toxic) without near copies, which would make their words look like a habit: those with the same smallest 5-word shingle."""
    def smallest(batches):
        for batch in batches:
            keys = []
            for block in blocks(batch.column(0)):
                words, starts = word_hashes(block, lower=True)
                for a, b in zip(starts[:-1], starts[1:]):
                    shingles = window_hashes(words[a:b], min(5, b - a)) if b > a else np.zeros(1, np.uint64)
                    keys.append(int(shingles.min()) >> 1)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(keys, pa.int64())], names=["text", "toxic", "copy"])

    return texts.mapInArrow(smallest, "text binary, toxic int, copy long").dropDuplicates(["copy", "toxic"]).drop("copy")


def _lexicon(texts: DataFrame) -> dict[str, float]:
    """Words and stems that stand out in toxic texts, with the logarithm of how much."""
    def count(batches):
        for batch in batches:
            found = {}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                forms = Counter()
                words = Counter(w.strip(EDGES) for w in words_of(text))
                for word, n in words.items():
                    for end in range(SHORTEST_STEM, len(word) + 1):
                        forms[word[:end]] += n
                    if len(word) >= SHORTEST_STEM:
                        forms[word + "$"] += n
                forms[""] = sum(words.values())
                for form, n in forms.items():
                    row = found.setdefault(form, [0.0, 0.0, 0])
                    row[toxic] += math.log2(1 + n) if form else n
                    row[2] += toxic
            yield pa.record_batch([pa.array(list(found), pa.string()), *(pa.array([r[k] for r in found.values()], pa.float64()) for k in range(3))],
                                  names=["form", "clean", "toxic", "texts"])

    counts = texts.mapInArrow(count, "form string, clean double, toxic double, texts double").groupBy("form").agg(
        *(F.sum(c).alias(c) for c in ("clean", "toxic", "texts"))).checkpoint()
    whole = counts.filter("form = ''").first()
    if not whole or not whole.toxic or not whole.clean:
        return {}
    lift = (F.col("toxic") / whole.toxic) / ((F.col("clean") + 0.5) / whole.clean)
    rows = counts.filter("form != ''").withColumn("lift", lift).filter((F.col("lift") > LIFT) & (F.col("texts") >= max(3.0, whole.texts / 200))).withColumn(
        "gain", F.round(F.col("texts") * F.log("lift"), 6)).filter(F.col("gain") > GAIN).orderBy(F.desc("gain"), F.length("form").desc(), "form").limit(20 * TERMS).collect()
    terms = {}
    for r in rows:  # of forms that begin alike the most telling one stands for all
        if len(terms) < TERMS and not any(r.form.startswith(t) or t.startswith(r.form) for t in terms):
            terms[r.form] = math.log(r.lift)
    return terms


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a penalty on all but the constant."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (p - y)) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def learn_toxicity(texts: DataFrame, labels: DataFrame, most: int = 5000) -> ToxicityModel:
    """Texts (id, text) and labels (id, toxic 0 or 1) -> model, fitted to at most ``most`` texts of each label, chosen by hashes of their ids.

    Rows without id or label are left out.  Without texts of both kinds every score is the share of toxic ones.
    """
    labels = labels.filter("toxic in (0, 1)").groupBy("id").agg(F.max("toxic").cast("int").alias("toxic")).filter("id is not null")
    n = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [labels.filter(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(most) for t in (0, 1)]
    texts = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select(F.col("text").cast("binary").alias("text"), "toxic")  # 2 * most ids at most
    texts = _one_of_each_copy(texts).checkpoint()
    model = ToxicityModel(_lexicon(texts))

    def spellings(batches):
        finder = model.finder()
        for batch in batches:
            rows = [words_of(t) for t in batch.column(0).to_pylist()]
            out = [(kind, word, toxic) for words, toxic, finds in zip(rows, batch.column(1).to_pylist(), model.finds(rows, finder))
                   for at, spelling, _, edits in finds
                   for kind, word in [("spelling", spelling)] * (edits > 0) + [("context", w) for w in model.surroundings(words, at)] + [("context", "")]]
            yield pa.record_batch([pa.array([r[k] for r in out], t) for k, t in enumerate((pa.string(), pa.string(), pa.int32()))], names=["kind", "word", "toxic"])

    seen = texts.mapInArrow(spellings, "kind string, word string, toxic int").groupBy("kind", "word").agg(
        F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"), F.count(F.when(F.col("toxic") == 0, 1)).alias("clean")).checkpoint()
    model.harmless = frozenset(r.word for r in seen.filter("kind = 'spelling' and clean > 0 and clean * 2 >= toxic").collect())
    finds = seen.filter("kind = 'context' and word = ''").first()
    if finds and finds.toxic and finds.clean:
        odds = F.log((F.col("toxic") + 20 * finds.toxic / (finds.toxic + finds.clean)) / (F.col("clean") + 20 * finds.clean / (finds.toxic + finds.clean)) * finds.clean / finds.toxic)
        often = seen.filter("kind = 'context' and word != ''").orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").limit(TERMS)
        model.context = {r.word: r.odds for r in often.withColumn("odds", odds).collect()}

    measured = np.array([[r.toxic, *r.measures] for r in _measured(texts, model, "toxic int").collect()], float).reshape(-1, 7)
    y = measured[:, 0]
    weight = np.where(y == 1, n.get(1, 0) / max(1, (y == 1).sum()), n.get(0, 0) / max(1, (y == 0).sum()))
    model.weights = _fit(measured[:, 1:], y, weight * len(y) / max(1.0, weight.sum()))
    return model


def _measured(texts: DataFrame, model: ToxicityModel, key: str) -> DataFrame:
    """(text, key) -> (key, measures)."""
    def measure(batches):
        finder = model.finder()
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                rows = [words_of(t) for t in part.column(0).to_pylist()]
                found = [model.measures(words, finds) for words, finds in zip(rows, model.finds(rows, finder))]
                yield pa.record_batch([part.column(1), pa.array(found, pa.list_(pa.float64()))], names=[key.split()[0], "measures"])

    return texts.mapInArrow(measure, f"{key}, measures array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): how likely each text is toxic, from 0 to 1.  A null or empty text has none of the terms, and the score that goes with that."""
    weights = F.array(*(F.lit(w) for w in model.weights))
    total = F.aggregate(F.zip_with("measures", weights, lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
    texts = docs.select(F.col(text_col).cast("binary").alias("text"), F.col(id_col).cast("long").alias("id"))
    return _measured(texts, model, "id long").select(F.col("id").alias(id_col), (1 / (1 + F.exp(-total))).alias("score"))
