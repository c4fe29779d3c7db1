"""Token ids as ORC files for training.

Rows lie in ascending order of document ids, over the files and within them.
ORC run-length encodes the ids, keeps the range of document ids for every
stripe and every few thousand rows, and a Bloom filter on them. Readers work
on stripes side by side and skip those that cannot hold a wanted document.

``offset`` is a row's number of ids before it in the task that wrote it, so
the place of a document in the whole token stream needs only one total a file.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import MEMO_ENTRIES, Memo
from shoplens.llm.words import text_blocks

TOKENIZER_FILE = "word_bpe_49k.json"
#: Rows between two entries of the row index, and bytes of a stripe.
INDEX_ROWS, STRIPE_BYTES = 1000, 64 << 20


#: Bytes of text whose distinct words are encoded together.
BLOCK_BYTES = 4 << 20
#: Parts of words with punctuation that a worker remembers.
PART_ENTRIES = 50_000
#: A match of the tokenizer always ends between such a letter and punctuation.
#: Other letters may turn into a letter and a mark, which joins what follows.
CUT = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[!-/:-@\[-`{-~])")
#: Lower-case letters that no normalising changes.
PLAIN = re.compile("[a-zß-öø-ÿ]+")


def word_encoder(definition: str) -> Callable[[str], bytes]:
    """A function from a word (no white space) to its packed ids that
    remembers parts of words.

    The tokenizer must lower-case texts and split them at punctuation. Words
    of plain letters need nothing else and go straight to its model.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    merge = tokenizer.model.tokenize
    # The model sees each byte of a letter as a sign of its own.
    signs = {code: tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0] for code in range(ord("ß"), 256) if chr(code).isalpha()}

    def encode_part(part: str) -> bytes:
        if PLAIN.fullmatch(part):
            ids = [token.id for token in merge(part if part.isascii() else part.translate(signs))]
        else:
            ids = tokenizer.encode(part, add_special_tokens=False).ids
        return pack(f"<{len(ids)}i", *ids)

    parts = Memo(encode_part, PART_ENTRIES)

    def encode(word: str) -> bytes:
        if "<|" in word:  # may hold a special token
            return encode_part(word)
        lower = word.lower()
        if PLAIN.fullmatch(lower):
            return encode_part(lower)
        found = CUT.split(word)
        return parts[word] if len(found) == 1 else b"".join([parts[p.lower() if p.isascii() else p] for p in found])

    return encode


class WordIds:
    """The ids of words, remembered from one block of text to the next.

    Words and ids lie in flat Arrow arrays, which take a fraction of the
    memory of a dict. Beyond ``entries`` words, those not seen for longest go.
    """

    def __init__(self, encode: Callable[[str], bytes], entries: int = MEMO_ENTRIES):
        self.encode, self.entries, self.blocks = encode, entries, 0
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.list_(pa.int32()))
        self.seen = np.zeros(0, np.int64)  # the last block that had the word

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each of ``words``, which are distinct."""
        found = pc.index_in(self.words, value_set=words)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        places = np.full(len(words), -1)
        places[found.drop_null().to_numpy()] = np.flatnonzero(known)
        new = places < 0
        places[new] = len(self.words) + np.arange(new.sum())
        fresh = words.filter(pa.array(new))
        packed = [*map(self.encode, fresh.to_pylist())]
        stops = np.cumsum([0, *map(len, packed)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))

        self.blocks += 1
        self.words, self.ids = pa.concat_arrays([self.words, fresh]), pa.concat_arrays([self.ids, lists])
        self.seen = np.concatenate([np.where(known, self.blocks, self.seen), np.full(len(fresh), self.blocks)])
        result = self.ids.take(pa.array(places))
        if len(self.words) > self.entries:
            keep = self.seen > min(np.median(self.seen), self.blocks - 1)
            self.words, self.ids, self.seen = self.words.filter(pa.array(keep)), self.ids.filter(pa.array(keep)), self.seen[keep]
        return result


@lru_cache(maxsize=1)  # the tasks of a Python worker share what it remembers
def word_ids(definition: str) -> WordIds:
    return WordIds(word_encoder(definition))


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str | None = None, *, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and write its ids, each closed by ``end_id``.

    ``tokenizer`` is a JSON file of the tokenizers library (by default the
    word vocabulary in the folder ``TOKENIZER_DIR``) that drops white space;
    every distinct word of a task is encoded once. Null texts count as empty.
    ``path`` must be new.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(definition)
        end = pa.array([[end_id]], pa.list_(pa.int32()))
        before = 0
        for batch in batches:
            for block in text_blocks(batch, "text", BLOCK_BYTES):
                words = pc.ascii_split_whitespace(block.column("text").cast(pa.large_string()).fill_null(""))
                bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
                distinct = words.flatten().dictionary_encode()
                # The end id stands behind the words of each text.
                codes = np.insert(distinct.indices.to_numpy(), bounds[1:], len(distinct.dictionary))
                ids = pa.concat_arrays([known.look_up(distinct.dictionary), end]).take(pa.array(codes))
                offsets = ids.offsets.to_numpy()[bounds + np.arange(len(bounds))].astype(np.int64)
                n = np.diff(offsets)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.values)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(before + offsets[:-1]), pa.array(n), lists], ["doc_id", "offset", "n_tokens", "ids"]
                )
                before += int(offsets[-1])
            pa.default_memory_pool().release_unused()  # else idle workers keep it

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(run, "doc_id long, offset long, n_tokens long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", INDEX_ROWS)
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("maxRecordsPerFile", 0)
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``. Conditions on ``doc_id`` reach the files."""
    schema = "doc_id long, offset long, n_tokens long, ids array<int>"
    rows = spark.read.schema(schema).orc(path).withColumn("file", F.col("_metadata.file_path"))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    files = F.broadcast(files)  # one small row for each file that a task wrote
    return rows.join(files, "file").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")


def ids_checksum(column: str):
    """The unsigned CRC-32 of ids as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")
        bounds = ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64())

    return checksum(column)
