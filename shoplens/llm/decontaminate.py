"""Benchmark items that leak into documents, found by spaced seeds.

An item leaks into a document when ``WINDOW`` consecutive words of the item
stand in the document one after another with at most ``SUBSTITUTIONS`` of them
replaced. Items of ``SHORTEST`` to ``WINDOW`` - 1 words must stand there whole
with at most one word replaced, shorter items word for word. Words are compared
without regard to the case of A-Z.

Each mask hashes the words at its 1-positions and ignores those at its
0-positions. The four masks were chosen so that at least one of them misses
every possible set of replaced words. Items shorter than ``SHORTEST`` have one
seed, the hash of all their words. Documents first meet a bit table of the
items' seeds whose size is fixed; survivors are joined to the seeds
themselves, and each alignment found is checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settle
from shoplens.llm.words import mix, text_blocks, word_hashes

WINDOW, SUBSTITUTIONS, SHORTEST = 13, 2, 10
MASKS = ("1100110011", "101011011", "1011000111", "111010101")
#: The masks of items of 1, 2, ... ``SHORTEST`` - 1 words follow the others.
_ALL_MASKS = (*MASKS, *("1" * n for n in range(1, SHORTEST)))
#: The fewest words of an item that mark a document as contaminated: shorter
#: phrases stand in many documents that never saw the benchmark.
TELLING_WORDS = 5
#: The bit table has 2^24 bits (2 MB) for any number of benchmark items.
TABLE_BITS = 24

_LOW = np.uint64((1 << TABLE_BITS) - 1)


def seeds(
    words: np.ndarray, bounds: np.ndarray, numbers: Iterable[int] = range(len(MASKS))
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the hashes at all places where it fits into a text,
    with the index of the first word."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    for number in numbers:
        mask = _ALL_MASKS[number]
        at = np.flatnonzero(left >= len(mask))
        total = np.full(len(at), number, np.uint64)
        for k, bit in enumerate(mask):
            if bit == "1":
                total = (total + words[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        yield mix(total), at


def _whole_mask(n_words: int) -> int:
    """The number of the mask that covers a short item."""
    return len(MASKS) + n_words - 1


def _last_of_each(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where each text has each of its hashes for the last time."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    last = np.ones(len(order), bool)
    last[:-1] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return order[last]


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of a seed in the bit table."""
    return (hashes & _LOW).astype(np.int64), ((hashes >> np.uint64(32)) & _LOW).astype(np.int64)


def _is_set(table: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _items(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            words, bounds = word_hashes(block.column("text"))
            for i, item in enumerate(block.column("id").to_pylist()):
                own = words[bounds[i] : bounds[i + 1]]
                if len(own) < max(min_words, 1):
                    continue
                numbers = range(len(MASKS)) if len(own) >= SHORTEST else [_whole_mask(len(own))]
                found = list(seeds(own, np.array([0, len(own)]), numbers))
                hashes = np.concatenate([h for h, _ in found])
                places = np.concatenate([at for _, at in found])
                yield pa.RecordBatch.from_pylist(
                    [{"item_id": item, "item_words": own.view(np.int64), "seeds": hashes.view(np.int64), "places": places}],
                    _ITEM_TYPE,
                )


_ITEM_TYPE = pa.schema(
    [("item_id", pa.int64()), ("item_words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64())), ("places", pa.list_(pa.int64()))]
)
_TEXT_TYPE = pa.schema(
    [("doc_id", pa.int64()), ("doc_words", pa.list_(pa.int64())), ("seeds", pa.list_(pa.int64())), ("places", pa.list_(pa.int64()))]
)


def _bit_table(items: DataFrame) -> np.ndarray:
    """A byte array of 2^TABLE_BITS bits with two bits set for each seed."""
    seed = F.col("seed")
    low = (1 << TABLE_BITS) - 1
    bit = F.explode(F.array(seed.bitwiseAND(low), F.shiftrightunsigned(seed, 32).bitwiseAND(low)))
    rows = (
        items.select(F.explode("seeds").alias("seed"))
        .select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 3).alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    table[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return table


def _suspects(batches: Iterator[pa.RecordBatch], table: np.ndarray, numbers: list[int]) -> Iterator[pa.RecordBatch]:
    """Documents with seeds that the bit table knows, with their words."""
    for batch in batches:
        for block in text_blocks(batch, "text"):
            words, bounds = word_hashes(block.column("text"))
            hits, places = [], []
            for number, (hashes, at) in zip(numbers, seeds(words, bounds, numbers), strict=True):
                one, two = _bits(hashes)
                known = np.flatnonzero(_is_set(table, one))
                known = known[_is_set(table, two[known])]
                if number >= len(MASKS):  # a short phrase may stand in a text very often
                    known = known[_last_of_each(hashes[known], np.searchsorted(bounds, at[known], side="right"))]
                hits.append(hashes[known])
                places.append(at[known])
            hits, places = np.concatenate(hits), np.concatenate(places)
            text = np.searchsorted(bounds, places, side="right") - 1
            ids = block.column("id")
            for i in np.unique(text):
                own = text == i
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "doc_id": ids[int(i)].as_py(),
                            "doc_words": words[bounds[i] : bounds[i + 1]].view(np.int64),
                            "seeds": hits[own].view(np.int64),
                            "places": places[own] - bounds[i],
                        }
                    ],
                    _TEXT_TYPE,
                )


def overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Where ``item``, laid over ``text`` at word ``shift``, matches it.

    Returns the first item word of the overlap, its length in words and how
    many of them are equal, or None if no window has few enough replaced.
    """
    first, last = max(0, -shift), min(len(item), len(text) - shift)
    window = min(WINDOW, len(item))
    allowed = SUBSTITUTIONS if window == WINDOW else int(window >= SHORTEST)
    if last - first < window:
        return None
    equal = np.concatenate([[0], np.cumsum(text[first + shift : last + shift] == item[first:last])])
    good = np.flatnonzero(equal[window:] - equal[:-window] >= window - allowed)
    if not len(good):
        return None
    start, stop = int(good[0]), int(good[-1]) + window
    return first + start, stop - start, int(equal[stop] - equal[start])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest overlap of each document and item among their alignments."""
    for batch in batches:
        rows = []
        for i in range(batch.num_rows):
            text, item = (batch.column(name)[i].values.to_numpy() for name in ("doc_words", "item_words"))
            found = []
            for shift in batch.column("shifts")[i].values.to_pylist():
                if match := overlap(text, item, shift):
                    start, n_words, n_equal = match
                    found.append((n_words, n_equal, start + shift, start))
            if found:
                n_words, n_equal, doc_word, item_word = max(found)
                ids = (batch.column(name)[i].as_py() for name in ("doc_id", "item_id"))
                rows.append((*ids, doc_word, item_word, n_words, n_equal))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"],
            )


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 1,
) -> DataFrame:
    """List which documents hold which benchmark items.

    Returns one row per document and item: ``doc_id``, ``item_id``,
    ``doc_word`` and ``item_word`` (where the longest overlap starts),
    ``n_words`` (its length) and ``n_equal`` (words not replaced). Documents
    without any are absent. Items of fewer than ``min_words`` words take no
    part. Null or empty texts hold nothing; an empty benchmark or document
    table gives an empty result; repeated rows change nothing; other columns
    are ignored.
    """
    items = settle(
        benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).mapInArrow(
            lambda batches: _items(batches, min_words), "item_id long, item_words array<long>, seeds array<long>, places array<long>"
        )
    )
    table = _bit_table(items)
    short = items.select(F.size("item_words").alias("n")).where(F.col("n") < SHORTEST).distinct().collect()
    numbers = [*range(len(MASKS)), *sorted(_whole_mask(row["n"]) for row in short)]
    suspects = settle(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
            lambda batches: _suspects(batches, table, numbers),
            "doc_id long, doc_words array<long>, seeds array<long>, places array<long>",
        )
    )
    pair = F.explode(F.arrays_zip("seeds", "places")).alias("at")
    of_docs = suspects.select("doc_id", pair).select("doc_id", F.col("at.seeds").alias("seed"), F.col("at.places").alias("here"))
    of_items = items.select("item_id", pair).select("item_id", F.col("at.seeds").alias("seed"), F.col("at.places").alias("there"))
    # A document meets an item once, however many alignments they have: at most one for each of their words.
    shift = F.col("here") - F.col("there")
    aligned = of_docs.join(of_items, "seed").groupBy("doc_id", "item_id").agg(F.collect_set(shift).alias("shifts"))
    return (
        aligned.join(suspects.select("doc_id", "doc_words"), "doc_id")
        .join(items.select("item_id", "item_words"), "item_id")
        .select("doc_id", "item_id", "shifts", "doc_words", "item_words")
        .mapInArrow(_verify, "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_equal long")
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_words", "n_equal", "doc_word", "item_word")).alias("best"))
        .select("doc_id", "item_id", "best.doc_word", "best.item_word", "best.n_words", "best.n_equal")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = TELLING_WORDS
) -> DataFrame:
    """Remove the documents that hold a benchmark item of at least ``min_words`` words."""
    found = benchmark_overlaps(docs, benchmark, id_col=id_col, text_col=text_col, min_words=min_words)
    return docs.join(found.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti").select(*docs.columns)
