"""Token ids in ORC files: ordered by document, prunable by id, readable stripe by stripe.

Ids are stored as integer lists, which ORC run-length encodes; row indexes and a
Bloom filter on the document id let a reader skip stripes and row groups.  Files
cover disjoint, ascending ranges of document ids.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END = 0
_CACHE = 400_000  # units remembered by a Python worker
_PART = 1 << 21  # bytes of text encoded together; more would save little time and take more memory
_SPACE = b"\t\n\v\f\r "
_WIDE_SPACE = [c.encode() for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]


def _members(values: bytes) -> np.ndarray:
    """Whether each of the 256 byte values is among ``values``."""
    found = np.zeros(256, bool)
    found[list(values)] = True
    return found


def _offsets(values: pa.Array, kind: type) -> np.ndarray:
    """Where each value starts in the array's bytes, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], kind)[values.offset:values.offset + len(values) + 1]


_IS_SPACE = _members(_SPACE)
_IS_ALNUM = _members(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


class Encoder:
    """Byte-level BPE that remembers the ids of the units it has met.

    A pre-token never runs on from a character into following white space, nor from
    a letter or digit into a punctuation mark, so texts cut there are encoded unit by unit.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a byte-level token has one character for each byte
        for token, i in vocabulary.items():
            self.lengths[i] = len(token)
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())  # never to be cut
        self.is_mark = _members(bytes(set(b",.;:!?") - set(added.encode())))

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where units meet: at the texts' bounds, at white space after anything else, and at a mark that closes a word."""
        white = _IS_SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = white[1:] & ~white[:-1]
        spaces = np.flatnonzero(cut)
        ends = spaces[data[spaces - 1] >= 128]
        for char in _WIDE_SPACE:
            same = ends[ends >= len(char)]
            for back, byte in enumerate(reversed(char), 1):
                same = same[data[same - back] == byte]
            cut[same] = False
        marks = spaces[self.is_mark[data[spaces - 1]]] - 1
        cut[marks[_IS_ALNUM[data[marks - 1]]]] = True
        cut[bounds] = True
        return np.flatnonzero(cut).astype(np.int32)

    def _learn(self, units: list[bytes]) -> None:
        """Encode unknown units: in one text where they can follow each other, which is far cheaper than one by one."""
        texts = [u.decode("utf-8", "replace") for u in units]
        joined = [u[0] in _SPACE and not t[-1].isspace() for u, t in zip(units, texts)]
        runs = [t for t, j in zip(texts, joined) if j]
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(runs)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum([len(t.encode()) for t in runs])
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
        data, at = ids.tobytes(), 0
        for unit, cut in zip((u for u, j in zip(units, joined) if j), (4 * cuts).tolist()):
            self.known[unit] = data[at:cut]
            at = cut
        found = self.tokenizer.encode_batch_fast([t for t, j in zip(texts, joined) if not j], add_special_tokens=False)
        for unit, one in zip((u for u, j in zip(units, joined) if not j), found):
            self.known[unit] = np.array(one.ids, "<u4").tobytes()

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Ids of each text, closed by the end id; null texts are empty."""
        texts = pc.fill_null(texts, b"")
        bounds = _offsets(texts, np.int32)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        cuts = self._cuts(data, bounds)
        units = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        different = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _CACHE:
            self.known.clear()
        self._learn([u for u in different if u not in self.known])
        ids = pa.array([*map(self.known.__getitem__, different), END.to_bytes(4, "little")], pa.large_binary())
        last = np.searchsorted(cuts, bounds[1:])  # units up to the end of each text
        found = ids.take(pa.array(np.insert(units.indices.to_numpy(), last, len(different))))
        ends = _offsets(found, np.int64)[np.concatenate([[0], last + np.arange(1, len(last) + 1)])] // 4
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(found.buffers()[2], "<i4", ends[-1])))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The worker's encoder, kept with its memory for the tasks that follow."""
    return Encoder(definition)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", files: int | None = None) -> None:
    """Write (id, ids) of every whole text, closed by the end id, in ascending order of the unique long ids.

    ``tokenizer`` is the JSON definition of a byte-level BPE without prefix space.
    Null texts are empty: they hold the end id alone.  The folder must be new.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches):
        tool = _encoder(definition.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + _PART, "right")))
                part = batch.slice(at, end - at)
                yield pa.record_batch({"doc_id": part.column(0), "ids": tool.encode(part.column(1))})
                at = end

    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
     .repartitionByRange(files, "id").sortWithinPartitions("id").mapInArrow(encode, "doc_id long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", 1000)
     .option("compression", "zstd").orc(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, ids); filters on doc_id skip files, stripes and row groups."""
    return spark.read.schema("doc_id long, ids array<int>").orc(folder)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: doc_id, start (ids before the document), n_tokens, ids_crc32 (of the little-endian ids)."""
    def digest(batches):
        for batch in batches:
            lists = batch.column(1)
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            yield pa.record_batch({"doc_id": batch.column(0), "file": batch.column(2), "n_tokens": pa.array(np.diff(ends), pa.int64()),
                                   "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())})

    rows = read_tokens(spark, folder).select("doc_id", "ids", F.col("_metadata.file_name").alias("file")).mapInArrow(
        digest, "doc_id long, file string, n_tokens long, ids_crc32 long").checkpoint()
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))  # one row per file
    before = files.select("file", (F.sum("n").over(Window.orderBy("first")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id")) - F.col("n_tokens")
    return rows.withColumn("inside", inside).join(before, "file").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
