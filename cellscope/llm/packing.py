"""Packing documents into training sequences along a space-filling curve.

Each document's token ids are hashed into a vector of few dimensions. A Hilbert curve through
that space gives the vector one number, and documents near each other on the curve are alike.
Documents are sorted by it and their ids fill sequences one after the other, so that a sequence
holds related texts and next to no padding.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.tables import read, row_key, stored
from cellscope.llm.words import pieces, span_hashes, text_bytes, word_spans

DIMENSIONS, LEVELS = 4, 12  # 48 bits of curve position
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
MARK = ~LETTER
MARK[:0x21] = MARK[0x7F:] = False


class CachedTokenizer:
    """Token ids of many texts, where each different word goes through the tokenizer once.

    It suits tokenizers that never join characters across white space, nor a letter or digit to a
    punctuation mark after it: the ids of a text are then those of its parts in a row. Texts with
    a special token's string inside are encoded whole."""

    def __init__(self, path: str, max_words: int = 2_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = [np.zeros(0, np.uint32)], np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start and the last ones end."""
        data, offsets = text_bytes(texts)
        starts, ends, _ = word_spans(data, offsets)
        inner = np.flatnonzero(LETTER[data[:-1]] & MARK[data[1:]]) + 1
        inner = inner[~np.isin(inner, offsets)]
        starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
        words, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.max_words:
            self.forget()
        place = np.searchsorted(self.known, words)
        new = np.flatnonzero(self.known[np.minimum(place, len(self.known) - 1)] != words) if len(self.known) else np.arange(len(words))
        if len(new):
            raw = data.tobytes()
            for some in np.array_split(new, len(new) // 20_000 + 1):
                self.learn(words[some], [raw[starts[i] : ends[i]].decode() for i in first[some]])
        at = self.at[np.searchsorted(self.known, words)]
        flat = self.ids[0]
        begin, count = self.starts[at][which], (self.starts[at + 1] - self.starts[at])[which]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = flat[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return self.whole(texts, ids, total[np.searchsorted(starts, offsets)])

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        edges = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])])
        cuts = np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), edges)
        order = np.argsort(merged := np.concatenate([self.known, hashes]), kind="stable")
        self.at = np.concatenate([self.at, len(self.starts) - 1 + np.arange(len(words))])[order]
        self.known = merged[order]
        self.starts = np.concatenate([self.starts, self.starts[-1] + cuts[1:]])
        self.ids = [np.concatenate([self.ids[0], np.array(found.ids, np.uint32)])]

    def whole(self, texts: pa.Array, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        odd = {i for s in self.special for i in np.flatnonzero(pa.compute.match_substring(texts, s).fill_null(False).to_numpy(zero_copy_only=False))}
        if not odd:
            return ids, ends
        each = [np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32) if i in odd else ids[ends[i] : ends[i + 1]] for i in range(len(texts))]
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])


def hilbert(points: np.ndarray, levels: int) -> np.ndarray:
    """Position along the Hilbert curve of points with integer coordinates below 2 ** levels.

    Coordinates are turned level by level into the curve's own frame; their bits, interleaved and
    read as a Gray code, count the cells that the curve has passed."""
    x = points.astype(np.int64).T.copy()
    for level in range(levels - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            flip = (x[i] & high) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    gray = np.zeros(x.shape[1], np.int64)
    for level in range(levels - 1, -1, -1):
        for row in x:
            gray = (gray << 1) | ((row >> level) & 1)
    shift = 1
    while shift < 64:
        gray ^= gray >> shift
        shift *= 2
    return gray


def curve_positions(ids: np.ndarray, ends: np.ndarray, vocabulary: int) -> np.ndarray:
    """Hilbert position of each document: its ids vote with random signs in every dimension, and
    the direction of the sum is what counts, so that long and short texts compare."""
    signs = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (vocabulary, DIMENSIONS))
    vectors = np.stack([np.diff(np.concatenate([[0], np.cumsum(signs[ids, d], dtype=np.int64)])[ends]) for d in range(DIMENSIONS)], 1).astype(float)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return hilbert(np.clip((vectors + 1) / 2 * (1 << LEVELS), 0, (1 << LEVELS) - 1), LEVELS)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, its ids with ``end_id`` after them (little-endian unsigned 32-bit, or 16-bit for
    vocabularies of that size), and its position on the curve."""

    def encode(batches):
        cached = CachedTokenizer(tokenizer)
        size = max(cached.tokenizer.get_vocab_size(), end_id + 1)
        width = np.uint16 if size <= 1 << 16 else np.uint32
        for batch in pieces(batches, "text"):
            ids, ends = cached.encode(batch.column("text"))
            ids = np.insert(ids, ends[1:], end_id).astype(width)
            ends = ends + np.arange(len(ends))
            cells = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("spread"), pa.array(cells, pa.binary()), pa.array(curve_positions(ids, ends, size)), pa.array(np.full(len(cells), width().itemsize))], names=["doc_id", "spread", "ids", "curve", "width"])

    rows = docs.select("doc_id", "text", row_key("doc_id", "text").alias("spread"))
    return rows.mapInArrow(encode, "doc_id long, spread long, ids binary, curve long, width long")


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids.

    Takes ``doc_id`` and ``text``; null texts are empty and still have their end id. Returns the
    pieces of all sequences: doc_id, start (the document's ids before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.
    Every task fills its own stretch of the curve; what is left at its end goes into sequences
    whose lengths are powers of two, which need no padding. Repeated rows are packed each; an
    empty table gives no pieces."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["curve", "spread", "doc_id"]  # equal texts share a position: the key spreads them over tasks
    along = stored(tokenized(docs, tokenizer, end_id), "packing").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def fill(batches):
        sequence, room, rows = TaskContext.get().partitionId() << 40, length, []

        def put(doc, start, ids, total):
            nonlocal sequence, room
            while len(ids):
                rows.append((doc, start, min(room, len(ids)), ids[:room].tobytes(), total, sequence, length - room))
                start, ids, room = start + min(room, len(ids)), ids[room:], room - min(room, len(ids))
                if not room:
                    sequence, room = sequence + 1, length

        def flush(keep):
            out, rows[:] = rows[: len(rows) - keep], rows[len(rows) - keep :]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            for doc, raw, width in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "width"))):
                ids = np.frombuffer(raw, f"<u{width}").astype("<u4")
                put(doc, 0, ids, len(ids))
                if len(rows) > 5000:
                    open_rows = sum(1 for r in rows[-length:] if r[5] == sequence)
                    if len(rows) > open_rows:
                        yield flush(open_rows)
        tail = [r for r in rows[-length:] if r[5] == sequence]
        rows[:] = rows[: len(rows) - len(tail)]
        left, room = sum(r[2] for r in tail), 0
        for doc, start, _, raw, total, _, _ in tail:
            ids = np.frombuffer(raw, "<u4")
            while len(ids):
                if not room:  # a new sequence: the largest power of two that is left
                    size = room = 1 << (left.bit_length() - 1)
                n = min(room, len(ids))
                rows.append((doc, start, n, ids[:n].tobytes(), total, sequence, size - room))
                start, ids, room, left = start + n, ids[n:], room - n, left - n
                if not room:
                    sequence += 1
        if rows:
            yield flush(0)

    return along.mapInArrow(fill, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's ids lie in the packed sequences, with a checksum of every piece."""
    return pack(read(spark, root, "documents"), tokenizer_path()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
