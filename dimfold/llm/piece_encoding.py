"""Encoding texts into SentencePiece pieces, and back, as a max-plus parallel scan.

A text's best segmentation maximises the sum of its pieces' scores (Viterbi over
a unigram model).  Long texts are cut into chunks that any task can work on:

1. each chunk yields a transfer matrix: the best score from a first cut ``i``
   characters into the chunk to a first cut ``j`` characters beyond its end.  No
   piece is longer than ``reach`` characters, so the matrix is small.
2. a text's matrices combine in max-plus algebra into the best scores at each chunk
   border.
3. from these, each chunk finds the first cut that leads to each cut beyond its end;
   followed back from the text's end, they give one cut at each border.
4. each chunk is then encoded by itself, between the cuts found.

Of equally good segmentations, that with the longest last piece counts, then the
longest before it, and so on.  Steps 3 and 4 keep this order, so a text's ids
don't depend on where it was cut.

The vocabulary comes from a SentencePiece model file.  Models trained as BPE hold
ranks instead of probabilities, so scores follow Zipf's law over the order of the
pieces, in whole thousandths: sums are exact in any order.  What no piece covers
becomes byte pieces, so decoding restores every text exactly.
"""

from __future__ import annotations

import math
import re
import struct
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Unigram

CHUNK = 1 << 15
_CACHE = 400_000  # words remembered by a task
_NEVER = -(1 << 60)
_WORD = re.compile(r" *[^ ]+| +")


@dataclass
class Vocabulary:
    """Pieces as plain text with their ids and scores; byte pieces by value."""

    pieces: dict[str, tuple[int, int]]
    bytes_from: int
    byte_score: int
    by_id: list[bytes]
    reach: int
    words_apart: bool
    heads: set[str]
    scores: np.ndarray
    viterbi: Tokenizer
    viterbi_ids: np.ndarray
    viterbi_lengths: np.ndarray
    characters: frozenset[str]
    known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        spelled = [model.id_to_piece(i).replace("▁", " ") for i in range(n)]
        plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = {spelled[i]: (i, -round(1000 * math.log(rank + 2))) for rank, i in enumerate(plain)}  # Zipf
        first_byte = next(i for i in range(n) if model.is_byte(i))
        by_id = [s.encode() for s in spelled]
        by_id[first_byte:first_byte + 256] = [bytes([b]) for b in range(256)]
        byte_score = -round(2000 * math.log(n))
        scores = np.full(n, byte_score, np.int64)
        for i, score in pieces.values():
            scores[i] = score
        return cls(pieces, first_byte, byte_score, by_id, max(map(len, pieces)), not any(" " in p.lstrip(" ") for p in pieces),
                   {p[:i] for p in pieces for i in range(1, len(p))}, scores,
                   Tokenizer(Unigram([(p, float(score)) for p, (_, score) in pieces.items()])),
                   np.array([i for i, _ in pieces.values()], "<i4"), np.array([len(p) for p in pieces]),
                   frozenset(p for p in pieces if len(p) == 1))

    def steps(self, text: str, at: int) -> list[tuple[int, int]]:
        """(length, score) of what can follow position ``at``."""
        part, n = text[at], 1
        hit = self.pieces.get(part)
        out = [(1, hit[1] if hit else self.byte_score * len(part.encode("utf-8", "surrogateescape")))]
        while part in self.heads and at + n < len(text):
            n += 1
            part = text[at:at + n]
            if hit := self.pieces.get(part):
                out.append((n, hit[1]))
        return out

    def best(self, text: str) -> bytes:
        """Ids (little-endian 32-bit) of the best segmentation of a text."""
        size, get, heads = len(text), self.pieces.get, self.heads
        score, back = [_NEVER] * (size + 1), [0] * (size + 1)
        score[0] = 0
        for at, part in enumerate(text):
            base, end = score[at], at + 1
            hit = get(part)
            total = base + (hit[1] if hit else self.byte_score * len(part.encode("utf-8", "surrogateescape")))
            if total > score[end]:
                score[end], back[end] = total, at
            while part in heads and end < size:
                end += 1
                part = text[at:end]
                hit = get(part)
                if hit and base + hit[1] > score[end]:
                    score[end], back[end] = base + hit[1], at
        ids: list[int] = []
        while size:
            part = text[back[size]:size]
            if hit := get(part):
                ids.append(hit[0])
            else:
                ids += [self.bytes_from + b for b in reversed(part.encode("utf-8", "surrogateescape"))]
            size = back[size]
        return struct.pack(f"<{len(ids)}i", *reversed(ids))

    def _learn(self, words: list[str]) -> None:
        """Encode unknown words: in one text where no piece can cross from one to the next and none needs byte pieces."""
        runs = [w for w in words if self.words_apart and w[0] == " " != w[-1] and self.characters.issuperset(w)]
        if runs:
            found = np.array(self.viterbi.encode_batch_fast(["".join(runs)], add_special_tokens=False)[0].ids)
            cuts = np.searchsorted(np.cumsum(self.viterbi_lengths[found]), np.cumsum([len(w) for w in runs])) + 1
            data, at = self.viterbi_ids[found].tobytes(), 0
            for word, cut in zip(runs, (4 * cuts).tolist()):
                self.known[word] = data[at:cut]
                at = cut
        for word in set(words).difference(runs):
            self.known[word] = self.best(word)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids (little-endian 32-bit) of each text."""
        words = [_WORD.findall(t) if self.words_apart else [t] for t in texts]
        if len(self.known) > _CACHE:
            self.known.clear()
        self._learn(list(set().union(*words).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.by_id.__getitem__, ids.tolist()))

    def total(self, ids: bytes) -> int:
        """Score of an encoding, byte pieces included."""
        return int(self.scores[np.frombuffer(ids, "<i4")].sum())

    def _sweep(self, text: str, size: int, entries: int) -> np.ndarray:
        """Best scores from each of the first ``entries`` positions to every position; steps start before ``size``."""
        best = np.full((len(text) + 1, entries), _NEVER, np.int64)
        for i in range(min(entries, len(text) + 1)):
            best[i, i] = 0
        for at in range(size):
            for length, gain in self.steps(text, at):
                np.maximum(best[at + length], best[at] + gain, out=best[at + length])
        return best

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Matrix [i, j] for the chunk ``text[:size]``; what follows is the look-ahead."""
        out = np.full((self.reach, self.reach), _NEVER, np.int64)
        ends = min(self.reach, len(text) - size + 1)
        cuts = [m.start() for m in re.finditer(r"(?<=[^ ]) ", text[:size])] if self.words_apart else []
        if not cuts:
            swept = self._sweep(text, size, self.reach)
            for i in range(min(self.reach, size + 1)):
                out[i, :ends] = swept[size:size + ends, i]
            return out
        first, last = cuts[0], cuts[-1]
        head = self._sweep(text[:first], first, self.reach)[first]
        middle = self.total(self.encode(text[first:last]))
        tail = self._sweep(text[last:], size - last, 1)[size - last:size - last + ends, 0]
        out[:, :ends] = np.maximum(head[:, None] + middle + tail[None, :], _NEVER)
        return out

    def entries(self, text: str, size: int, reached: np.ndarray) -> np.ndarray:
        """For each first cut beyond the chunk ``text[:size]``, the first cut in it on the best way there; ``reached`` scores the latter."""
        word = re.search(r"(?<=[^ ]) ", text[:size]) if self.words_apart else None
        end = word.start() if word else size
        body = text[:end] if word else text
        score, origin = [_NEVER] * (len(body) + self.reach), list(range(len(body) + self.reach))
        score[:self.reach] = reached.tolist()
        for at in range(end):
            for length, gain in self.steps(body, at):
                if score[at] + gain > score[at + length]:
                    score[at + length], origin[at + length] = score[at] + gain, origin[at]
        return np.full(self.reach, origin[end]) if word else np.array(origin[end:end + self.reach])


def border_scores(matrices: list[np.ndarray]) -> list[np.ndarray]:
    """Best scores of the first cuts in each chunk, from the matrices of one text in order."""
    reached = [np.full(len(matrices[0]), _NEVER, np.int64)]
    reached[0][0] = 0
    for m in matrices[:-1]:
        reached.append(np.maximum(reached[-1][:, None] + m, _NEVER).max(axis=0))
    return reached


def border_cuts(entries: list[np.ndarray]) -> list[int]:
    """Best first cut in each chunk, followed back from the text's end, and 0 for that end."""
    cuts = [0]
    for came_from in reversed(entries):
        cuts.append(int(came_from[cuts[-1]]))
    return cuts[::-1]


def _ids(parts: list[bytes]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """One row (id, ids array<int>) per document; null and empty texts have no ids.  Ids of documents are unique longs."""
    if chunk < 64:
        raise ValueError("chunks must be longer than any piece")
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(Vocabulary.load(model_file))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    long_text = F.octet_length("text") > chunk

    def short(batches):
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                texts = [x.as_py().decode("utf-8", "surrogateescape") for x in part.column(1)]
                yield pa.record_batch({"id": part.column(0), "ids": _ids(model.value.encode_all(texts))})

    def cut(batches):
        for batch in batches:
            for i, raw in zip(batch.column(0), batch.column(1)):
                text, i = raw.as_py().decode("utf-8", "surrogateescape"), i.as_py()
                for k, a in enumerate(range(0, len(text), chunk)):
                    body = text[a:a + chunk + model.value.reach - 1].encode("utf-8", "surrogateescape")
                    yield pa.record_batch({"id": pa.array([i], pa.int64()), "k": pa.array([k], pa.int64()),
                                           "size": pa.array([min(chunk, len(text) - a)], pa.int64()), "body": pa.array([body], pa.binary())})

    def transfer(batches):
        for batch in batches:
            found = [model.value.transfer(b.as_py().decode("utf-8", "surrogateescape"), n.as_py()).tobytes() for n, b in zip(batch.column(2), batch.column(3))]
            yield pa.record_batch({"id": batch.column(0), "k": batch.column(1), "matrix": pa.array(found, pa.binary())})

    def combine(table):
        table = table.sort_by("k")
        reach = model.value.reach
        scores = border_scores([np.frombuffer(m.as_py(), np.int64).reshape(reach, reach) for m in table["matrix"]])
        return pa.table({"id": table["id"], "k": table["k"], "reached": pa.array([x.tobytes() for x in scores], pa.binary())})

    def enter(batches):
        for batch in batches:
            _, _, size, body, reached = (batch.column(i).to_pylist() for i in range(5))
            found = [model.value.entries(b.decode("utf-8", "surrogateescape"), n, np.frombuffer(r, np.int64)).astype(np.int64).tobytes() for n, b, r in zip(size, body, reached)]
            yield pa.record_batch({"id": batch.column(0), "k": batch.column(1), "entries": pa.array(found, pa.binary())})

    def follow(table):
        table = table.sort_by("k")
        cuts = border_cuts([np.frombuffer(e.as_py(), np.int64) for e in table["entries"]])
        return pa.table({"id": table["id"], "k": table["k"], "first": pa.array(cuts[:-1], pa.int64()), "beyond": pa.array(cuts[1:], pa.int64())})

    def between(batches):
        for batch in batches:
            _, _, size, body, first, beyond = (batch.column(i).to_pylist() for i in range(6))
            texts = (b.decode("utf-8", "surrogateescape")[f:n + e] for n, b, f, e in zip(size, body, first, beyond))
            yield pa.record_batch({"id": batch.column(0), "k": batch.column(1), "ids": _ids([model.value.encode(t) for t in texts])})

    chunks = rows.filter(long_text).mapInArrow(cut, "id long, k long, size long, body binary").repartition("id", "k").checkpoint()
    scores = chunks.mapInArrow(transfer, "id long, k long, matrix binary").groupBy("id").applyInArrow(combine, "id long, k long, reached binary")
    entries = chunks.join(scores, ["id", "k"]).select("id", "k", "size", "body", "reached").mapInArrow(enter, "id long, k long, entries binary")
    cuts = entries.groupBy("id").applyInArrow(follow, "id long, k long, first long, beyond long")
    parts = chunks.join(cuts, ["id", "k"]).select("id", "k", "size", "body", "first", "beyond").mapInArrow(between, "id long, k long, ids array<int>")
    joined = parts.groupBy("id").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("k", "ids"))), lambda x: x["ids"])).alias("ids"))
    return rows.filter(~long_text).mapInArrow(short, "id long, ids array<int>").union(joined).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded`` (binary) to rows with ``ids``: the exact bytes that were encoded; null ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))
    names = encoded.columns
    at = names.index("ids")

    def decode(batches):
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                texts = [model.value.decode(x.values.to_numpy()) if x.is_valid else b"" for x in part.column(at)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.binary())], names=[*names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, decoded binary")
