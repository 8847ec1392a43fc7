"""Scores every text by a trigram model learnt from the same table, in one shuffle of its tokens.

P(w | v u) = (c(v u w) + B (c(u w) + K P(w))) / (c(v u) + B (c(u) + K)), with P(w) =
(c(w) + 1) / (N + V + 1).  After unseen pairs v u that is the bigram value.  The
logarithm splits into a part that depends on w and its predecessors and one that
depends on u and its predecessor alone.  So tokens are dealt by word: each share of the
words builds its part of the trie from the training documents and scores all
documents' tokens with it, and a document's sums are added up at the end.  No
machine holds the whole model, and the number of shares grows with that of
tokens, so a share doesn't.  Words with more than a thousandth of all tokens
are dealt by word and predecessor; there are fewer than a thousand of them.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.ngram_trie import Level
from dimfold.llm.textblocks import blocks, mix, word_hashes

K = 200.0  # best likelihood of held-out texts among powers of ten times two
B = 0.003  # weight of the bigram counts; best likelihood likewise, among 0.3, 0.1, 0.03, 0.01 and 0.003
HOT = 1000  # words with more than 1 / HOT of the training tokens are spread
SHARE = 1_400_000  # tokens of a share: more take more memory, fewer split a text's sums into more parts
END = np.uint64(0x5EED_0F_E4D)
END_BEFORE = np.uint32(int(mix(np.array([END]))[0]) >> 32)


def held_out(doc_id: int) -> bool:
    """A fixed seventh of the documents is kept from training."""
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


def _tokens(column: pa.Array):
    """Per block: first row, tokens with an end after each row's words, and where each row's tokens end."""
    for block in blocks(column, 8 << 20):
        words, starts = word_hashes(block, lower=True)
        yield block.first, np.insert(words, starts[1:], END), starts[1:] + np.arange(1, len(block) + 1)


def _vocabulary(docs: DataFrame) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Training tokens, distinct ones, and the frequent words (sorted) with their counts."""
    def count(batches):
        for batch in batches:
            train = np.array([not held_out(i) for i in batch.column(0).to_pylist()], bool)
            parts = [tokens[np.repeat(train[first:first + len(ends)], np.diff(ends, prepend=0))] for first, tokens, ends in _tokens(batch.column(1))]
            words, n = np.unique(np.concatenate(parts) if parts else np.zeros(0, np.uint64), return_counts=True)
            yield pa.record_batch({"word": words.astype(np.int64), "n": n})

    def summarise(batches):
        total = distinct = 0
        words, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            n = batch.column(1).to_numpy()
            total, distinct = total + int(n.sum()), distinct + len(n)
            words, counts = np.concatenate([words, batch.column(0).to_numpy()]), np.concatenate([counts, n])
            often = counts * HOT > total
            words, counts = words[often], counts[often]
        yield pa.record_batch({"total": pa.array([total], pa.int64()), "distinct": pa.array([distinct], pa.int64()),
                               "words": pa.array([words.tolist()], pa.list_(pa.int64())), "counts": pa.array([counts.tolist()], pa.list_(pa.int64()))})

    parts = docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).mapInArrow(
        summarise, "total long, distinct long, words array<long>, counts array<long>").collect()
    total = sum(p.total for p in parts)
    often = sorted((np.uint64(w % 2**64), n) for p in parts for w, n in zip(p.words, p.counts) if n * HOT > total)
    return total, sum(p.distinct for p in parts), np.array([w for w, _ in often], np.uint64), np.array([n for _, n in often], np.int64)


def _deal(batches, shares: int, hot: np.ndarray):
    """Packs tokens by share: sorted words with their number of tokens, then both predecessors and document of each token."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, tokens, ends in _tokens(batch.column(1)):
            sizes = np.diff(ends, prepend=0)
            doc = np.repeat(np.arange(len(ends)), sizes)
            before = np.roll(tokens, 1)
            before[ends - sizes] = END
            before = (mix(before) >> np.uint64(32)).astype(np.uint32)
            earlier = np.roll(before, 1)
            earlier[ends - sizes] = END_BEFORE
            key = np.where(np.isin(tokens, hot), tokens + before, tokens)
            share = (mix(key) % np.uint64(shares)).astype(np.int64)
            order = np.lexsort((tokens, share))
            share, tokens, before, earlier, doc = share[order], tokens[order], before[order], earlier[order], doc[order]
            at = np.searchsorted(share, np.arange(shares + 1))
            for s in np.flatnonzero(np.diff(at)):
                part = slice(at[s], at[s + 1])
                words, n = np.unique(tokens[part], return_counts=True)
                docs, row = np.unique(doc[part], return_inverse=True)
                yield pa.record_batch({
                    "share": pa.array([s], pa.int32()), "words": [words.tobytes()], "repeats": [n.astype(np.uint32).tobytes()],
                    "before": [before[part].tobytes()], "earlier": [earlier[part].tobytes()], "docs": [ids[first + docs].tobytes()],
                    "row": [row.astype(np.uint16 if len(docs) <= 1 << 16 else np.uint32).tobytes()]})


def _score(table: pa.Table, total: int, distinct: int, hot: np.ndarray, hot_counts: np.ndarray, parts: int) -> pa.Table:
    """One share of the words: builds its trie and adds up its tokens for each document."""
    words, before, earlier, docs = [], [], [], []
    for w, n, b, e, d, r in zip(*(table[c].to_pylist() for c in ("words", "repeats", "before", "earlier", "docs", "row"))):
        b = np.frombuffer(b, np.uint32)
        words.append(np.repeat(np.frombuffer(w, np.uint64), np.frombuffer(n, np.uint32)))
        before.append(b)
        earlier.append(np.frombuffer(e, np.uint32))
        docs.append(np.frombuffer(d, np.int64)[np.frombuffer(r, np.uint16 if len(r) == 2 * len(b) else np.uint32)])
    del table
    vocabulary, word = np.unique(np.concatenate(words), return_inverse=True)
    ids, doc = np.unique(np.concatenate(docs), return_inverse=True)
    word, doc = word.astype(np.int32), doc.astype(np.int32)
    before, earlier = np.concatenate(before), np.concatenate(earlier)
    del words, docs
    train = ~np.array([held_out(i) for i in ids.tolist()], bool)[doc]
    counts = np.bincount(word[train], minlength=len(vocabulary))
    if len(hot):  # their tokens are spread over all shares
        at = np.minimum(np.searchsorted(hot, vocabulary), len(hot) - 1)
        counts = np.where(hot[at] == vocabulary, hot_counts[at], counts)
    single = (counts + 1) / (total + distinct + 1)
    pairs, pair, seen = np.unique((word[train].astype(np.uint64) << np.uint64(32)) | before[train], return_inverse=True, return_counts=True)
    of = (pairs >> np.uint64(32)).astype(np.int64)
    weight = seen + K * single[of]
    triples, thrice = np.unique((pair.astype(np.uint64) << np.uint64(32)) | earlier[train], return_counts=True)
    above = (triples >> np.uint64(32)).astype(np.int64)
    found, value, at = Level(len(vocabulary), of, pairs & np.uint64(0xFFFFFFFF), np.log10(weight)).find(word, before)
    longer = np.zeros(len(word), bool)
    best = np.zeros(len(word))
    longer[found], best[found], _ = Level(len(pairs), above, triples & np.uint64(0xFFFFFFFF), np.log10(thrice + B * weight[above])).find(at[found], earlier[found])
    base = np.log10(single)
    # a token also stands as context of the next one; an end as that of its text's first word, which follows every end
    context = np.zeros(len(word))
    context[found] = seen[at[found]]
    context = np.where(vocabulary[word] == END, counts[word], context)
    score = np.where(longer, best, np.log10(B) + np.where(found, value, np.log10(K) + base[word])) - np.log10(context + B * (counts[word] + K))

    sums = {"tokens": (None, "<u4"), "known": (counts[word] > 0, "<u4"), "base": (base[word], "<f8"), "score": (score, "<f4")}
    part = (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    at = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(at))
    columns = {"ids": ids} | {name: np.bincount(doc, x, minlength=len(ids)).astype(kind) for name, (x, kind) in sums.items()}
    return pa.table({"part": pa.array(full, pa.int32())} | {
        name: pa.array([x[order[at[p]:at[p + 1]]].tobytes() for p in full], pa.binary()) for name, x in columns.items()})


def _total(table: pa.Table, total: int) -> pa.Table:
    """Adds up what the shares of the words found for one part of the documents."""
    def column(name: str, kind: str) -> np.ndarray:
        return np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])

    ids, row = np.unique(column("ids", "<i8"), return_inverse=True)
    tokens, known, base, score = (np.bincount(row, column(*c), minlength=len(ids)) for c in (("tokens", "<u4"), ("known", "<u4"), ("base", "<f8"), ("score", "<f4")))
    return pa.table({"id": ids, "held_out": pa.array([held_out(i) for i in ids.tolist()], pa.bool_()), "n_tokens": np.rint(tokens).astype(np.int64),
                     "n_known": np.rint(known).astype(np.int64), "train_tokens": np.full(len(ids), total, np.int64), "base_score": base, "score": score})


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score (unigrams), score (log10 probability of the text).

    Tokens are words with A-Z lower-cased, then one end; the end also stands
    before the first word.  Null texts are empty.  Ids are unique longs.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    total, distinct, hot, hot_counts = _vocabulary(rows)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = -(-(total + 1) * 7 // (6 * SHARE))  # a seventh of all texts is held out
    dealt = rows.mapInArrow(lambda b: _deal(b, shares, hot), "share int, words binary, repeats binary, before binary, earlier binary, docs binary, row binary")
    sums = dealt.groupBy("share").applyInArrow(lambda t: _score(t, total, distinct, hot, hot_counts, parts), "part int, ids binary, tokens binary, known binary, base binary, score binary")
    return sums.groupBy("part").applyInArrow(
        lambda t: _total(t, total), "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", id_col)
