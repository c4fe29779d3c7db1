"""Byte-level BPE from a rank file, and back.

A text is split by a pattern, and each match is encoded by itself. A minimal
perfect hash over the vocabulary resolves matches that are one token at once.
All others are merged from single bytes: the bytes form a linked list, and a
heap yields the adjacent pair of lowest rank until no pair is in the
vocabulary.

Ids travel packed, four little-endian bytes each.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import Memo

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The pattern never matches across the start of white space that follows
#: something else, so these stretches can be split and remembered apart.
STRETCH = regex.compile(r"\s*\S+|\s+")
#: Stretches above this length are encoded but not remembered.
LONGEST_KEPT = 64


def read_ranks(spark: SparkSession, path: str | None = None) -> list[bytes]:
    """The tokens of a rank file in the order of their ids.

    ``path`` may lie in any storage that Spark reads; by default it is the
    multilingual file in the folder ``TOKENIZER_DIR``.
    """
    path = path or "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    lines = spark.read.text(path).collect()  # bounded by the vocabulary
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.value.split() for line in lines if line.value)}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Maps each of n distinct keys to its own slot out of exactly n.

    Keys are dealt into small buckets. From the largest bucket on, each gets
    the first displacement that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.n_buckets = max(1, n // 3)
        self.slots: list[int] = [-1] * n
        self.shifts = [0] * self.n_buckets
        self.keys = keys
        buckets: list[list[tuple[int, int]]] = [[] for _ in range(self.n_buckets)]
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % self.n_buckets].append((h, i))
        for b in sorted(range(self.n_buckets), key=lambda b: -len(buckets[b])):
            shift = 0
            while buckets[b]:
                places = {self._slot(h, shift) for h, _ in buckets[b]}
                if len(places) == len(buckets[b]) and all(self.slots[p] < 0 for p in places):
                    for h, i in buckets[b]:
                        self.slots[self._slot(h, shift)] = i
                    break
                shift += 1
            self.shifts[b] = shift

    def _slot(self, h: int, shift: int) -> int:
        return ((h ^ (shift * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9 % (1 << 64) >> 20) % len(self.slots)

    def find(self, key: bytes) -> int:
        """The index of ``key``, or -1."""
        if not self.slots:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        i = self.slots[self._slot(h, self.shifts[h % self.n_buckets])]
        return i if self.keys[i] == key else -1


class ByteBpe:
    """Encodes text with the tokens of a rank file."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        self.ranks = {token: i for i, token in enumerate(tokens)}
        self.split = regex.compile(pattern)

    def merge(self, word: bytes) -> list[int]:
        """Merge bytes into tokens, always the pair of lowest rank first and
        of equal ones the leftmost."""
        n, ranks = len(word), self.ranks
        end = list(range(1, n + 1))  # of the part that starts here; 0 once merged away
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(word[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i > 0 and (r := ranks.get(word[before[i] : stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[word[i : end[i]]])
            i = end[i]
        return out

    def encode_stretch(self, text: str) -> bytes:
        ids: list[int] = []
        for part in self.split.findall(text):
            word = part.encode()
            i = self.whole.find(word)
            ids.extend([i] if i >= 0 else self.merge(word))
        return np.array(ids, "<u4").tobytes()

    def encoder(self) -> Callable[[str], bytes]:
        """A function from text to packed ids that remembers stretches."""
        memo = Memo(self.encode_stretch)

        def encode(text: str) -> bytes:
            return b"".join([memo[s] if len(s) <= LONGEST_KEPT else self.encode_stretch(s) for s in STRETCH.findall(text)])

        return encode


def encode_documents(docs: DataFrame, tokens: list[bytes], *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``ids`` for every row.

    Null texts count as empty and give no ids. Other columns are ignored.
    """

    bpe = ByteBpe(tokens)  # built once; its size is that of the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = bpe.encoder()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                packed = [encode(t.as_py() or "") for t in part.column("text")]
                sizes = pa.array([len(p) // 4 for p in packed], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded``, the bytes that the packed ``ids`` stand for."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        look_up = tokens.__getitem__
        return pa.array([b"".join(map(look_up, np.frombuffer(p.as_buffer(), "<u4").tolist())) for p in ids], pa.binary())

    return encoded.withColumn("decoded", decode("ids"))
