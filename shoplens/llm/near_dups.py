"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``min_percent`` / 100; groups are the connected
components of these links.

1. One pass over the texts gives each document the size and a fingerprint of
   its shingle set, the keys of its bands of minima and a signature that packs the two low
   bits of each of its minima.
2. Documents with equal sets form one class and go on as its smallest id.
3. Documents that share a band key are candidates. In each bucket all members
   are first compared with only the smallest and the largest id.
4. A pair goes on if the similarity estimated from its signatures' bit counts,
   corrected for chance agreement, comes near the limit, or if its sets are
   small. Shingle sets decide.
   Each document's best pair comes first, then those that still lie between
   groups.
5. A link that is still missing joins two groups of one bucket, so one of its
   ends lies outside that bucket's largest group. Such documents look for
   partners in other groups by their rarest shingles: similar sets must share
   one of them, at a place and with sizes that leave room for enough others.
   So members of a large bucket that only resemble each other never meet.

Shingle sets are compared as 32-bit hashes: two sets of n shingles share about
n * n / 2^32 by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.tables import settle
from shoplens.llm.words import distinct_hashes, mix, text_blocks, word_hashes

#: Minima of each set, and the most that form a band.
MINIMA, MOST_ROWS = 240, 6
#: The probability that a pair at the limit shares no band is at most this.
MISSED = 1e-5
#: Two bits are kept of each minimum, 32 minima in a 64-bit word.
SIGNATURE_WORDS = -(-MINIMA // 32)
#: The estimate may fall short of the limit by so many standard errors.
STANDARD_ERRORS = 5.05
#: In sets of so few shingles, chance agreement of minima depends on a handful
#: of values, and the estimate may be further off. They are compared in full.
SMALL_SET = 30
#: Entries of the table that orders shingles from rare to frequent.
SLOTS = 1 << 20

_rng = np.random.default_rng(20240101)
_FACTOR = _rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_ROW_FACTOR = mix(np.arange(1, MOST_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND = mix(np.arange(MINIMA, dtype=np.uint64))[:, None]


def band_rows(min_percent: int) -> int:
    """How many minima form a band: 6 at a limit of 80, fewer at lower ones."""
    for rows in range(MOST_ROWS, 0, -1):
        if (1 - (min_percent / 100) ** rows) ** (MINIMA // rows) <= MISSED:
            return rows
    raise ValueError(f"min_percent must be at least 5, not {min_percent}")


def estimate_margin(min_percent: int) -> float:
    """How far the estimate may fall short of the limit."""
    unequal = 0.75 * (1 - min(min_percent, 80) / 100)
    return STANDARD_ERRORS * (unequal * (1 - unequal) / MINIMA) ** 0.5 / 0.75


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, repeats included.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none. Returns the hashes and their bounds per text.
    """
    counts = np.diff(bounds)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(words), np.uint64)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words left in the text
    for k in range(size):
        hashes += np.where(left > k, padded[k : k + len(words)], np.uint64(0)) * factors[k]
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    hashes = mix(hashes + np.minimum(left, size).astype(np.uint64))
    return hashes[first < np.repeat(made, counts)], np.concatenate([[0], np.cumsum(made)])


def signatures(hashes: np.ndarray, bounds: np.ndarray, band: int = MOST_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Keys of bands of ``band`` minima and packed low bits of the minima of non-empty sets."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((MINIMA, len(bounds) - 1), np.uint32)
    for k in range(MINIMA):
        np.minimum.reduceat(values * _FACTOR[k] + _SHIFT[k], bounds[:-1], out=minima[k])
    wide = minima.astype(np.uint64)
    bands = MINIMA // band
    rows = wide[: bands * band].reshape(bands, band, -1) * _ROW_FACTOR[None, :band, None]
    keys = mix(rows.sum(axis=1, dtype=np.uint64) + _BAND[:bands])
    packed = np.zeros((SIGNATURE_WORDS, minima.shape[1]), np.uint64)
    for k in range(MINIMA):
        packed[k // 32] |= (wide[k] & np.uint64(3)) << np.uint64(2 * (k % 32))
    return keys.T, packed.T


def _lists(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    """A list column with ``rows`` where ``present`` and null elsewhere."""
    width = rows.shape[1]
    offsets = np.concatenate([[0], np.cumsum(np.where(present, width, 0))]).astype(np.int32)
    values = pa.array(np.ascontiguousarray(rows).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=pa.array(~present))


def _sketch(batches: Iterator[pa.RecordBatch], size: int, band: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            sets, bounds = distinct_hashes(*shingles(*word_hashes(block.column("text")), size))
            counts = np.diff(bounds)
            present = counts > 0
            total = np.concatenate([[0], np.cumsum(mix(sets ^ np.uint64(size)), dtype=np.uint64)])
            starts = np.concatenate([bounds[:-1][present], bounds[-1:]])
            if present.any():
                keys, packed = signatures(sets, starts, band)
            else:
                keys, packed = np.zeros((0, MINIMA // band), np.uint64), np.zeros((0, SIGNATURE_WORDS), np.uint64)
            print_of = (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(counts), pa.array(print_of), _lists(keys, present), _lists(packed, present)],
                ["id", "n_shingles", "fingerprint", "bands", "signature"],
            )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            sets, bounds = distinct_hashes(*shingles(*word_hashes(block.column("text")), size))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([block.column("id"), lists], ["id", "shingles"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures.

    Two-bit values of unequal minima agree by chance in a quarter of the
    cases, which the estimate takes out again.
    """
    odd = F.lit(0x5555555555555555)
    unequal = F.lit(0)
    for k in range(SIGNATURE_WORDS):
        x = a[k].bitwiseXOR(b[k])
        unequal += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(odd))
    return 1 - unequal / MINIMA / 0.75


def _promising(min_percent: int) -> Column:
    """Whether the sets behind two signatures may be similar enough."""
    small, large = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
    estimate = estimated_similarity(F.col("signature_a"), F.col("signature_b"))
    in_doubt = (small <= SMALL_SET) & (100 * small >= min_percent * large)
    return in_doubt | (estimate >= min_percent / 100 - estimate_margin(min_percent))


def _named(table: DataFrame, suffix: str) -> DataFrame:
    """``table`` with ``suffix`` behind its column names."""
    return table.select(*(F.col(name).alias(name + suffix) for name in table.columns))


def _similar(min_percent: int) -> Column:
    """Whether the sets ``shingles_a`` and ``shingles_b`` are similar enough."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return 100 * common >= min_percent * (F.size("shingles_a") + F.size("shingles_b") - common)


def _confirm(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sets = sets.select("id", "shingles")
    return settle(
        pairs.join(_named(sets, "_a"), F.col("a") == F.col("id_a"))
        .join(_named(sets, "_b"), F.col("b") == F.col("id_b"))
        .where(_similar(min_percent))
        .select("a", "b")
    )


def _levels(sets: DataFrame) -> np.ndarray:
    """How common shingles are, on a coarse scale, by the low bits of their hash.

    The table has a fixed size. It only orders shingles: where unlike ones
    share an entry, more pairs meet, but none is missed.
    """
    slot = F.explode("shingles").alias("shingle")
    counts = sets.select(slot).groupBy(F.col("shingle").bitwiseAND(SLOTS - 1).alias("slot")).count().toArrow()
    levels = np.zeros(SLOTS, np.uint8)
    levels[counts["slot"].to_numpy()] = 4 * np.log2(counts["count"].to_numpy()) + 1
    return levels


def _set_blocks(batches: Iterator[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` shingles each."""
    for batch in batches:
        ends = np.cumsum(batch.column("shingles").value_lengths().to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + limit, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def _first_shingles(batches: Iterator[pa.RecordBatch], levels: np.ndarray, min_percent: int) -> Iterator[pa.RecordBatch]:
    for batch in _set_blocks(batches):
        lists = batch.column("shingles")
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        values = lists.flatten().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((values, levels[values & (SLOTS - 1)], row))
        place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        left = sizes[row] - place
        keep = 100 * left >= min_percent * sizes[row]
        rows = pa.array(row[keep])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(rows),
                batch.column("group").take(rows),
                pa.array(sizes[row[keep]]),
                pa.array(values[order][keep]),
                pa.array(left[keep]),
            ],
            ["id", "group", "n", "shingle", "left"],
        )


def _rare_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as may be missing from a similar one.

    ``left`` counts the shingles from this one to the end of its set, in the
    common order from rare to frequent.
    """
    levels = _levels(sets)
    return settle(
        sets.mapInArrow(
            lambda batches: _first_shingles(batches, levels, min_percent),
            "id long, group long, n long, shingle int, left long",
        )
    )


def _size_class(n: Column) -> Column:
    """Sizes in steps of a twentieth."""
    return F.floor(F.log(n) / F.log(F.lit(1.05)))


def _meetings(some: DataFrame, others: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that may share enough shingles.

    At the first shingle that two sets share, the rest of either must still
    hold all that they need to have in common. This bounds the partner's size,
    so shingles are matched by size class too.
    """
    n, left = F.col("n"), F.col("left")
    lowest = F.ceil(n * min_percent / 100)
    highest = F.least(F.floor(n * 100 / min_percent), F.floor(left * (100 + min_percent) / min_percent) - n)
    seeking = some.where(highest >= lowest).withColumn(
        "class", F.explode(F.sequence(_size_class(lowest), _size_class(highest)))
    )
    room = F.least("left_a", "left_b") * (100 + min_percent) >= min_percent * (F.col("n_a") + F.col("n_b"))
    return (
        _named(seeking, "_a")
        .join(
            _named(others.withColumn("class", _size_class(n)), "_b"),
            (F.col("shingle_a") == F.col("shingle_b"))
            & (F.col("class_a") == F.col("class_b"))
            & (F.col("group_a") != F.col("group_b"))
            & room,
        )
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after some more links."""
    if links.isEmpty():
        return groups
    return connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Group documents whose texts are nearly equal.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its
    shingle set), ``component_id`` (smallest id of its group, itself
    included) and ``kept`` (true for that smallest id). Null, empty and blank
    texts have no shingles and are linked with nothing. Rows that repeat an
    id with the same text each give a row. Other columns are ignored.
    """
    band = band_rows(min_percent)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = settle(
        texts.mapInArrow(
            lambda batches: _sketch(batches, shingle_words, band),
            "id long, n_shingles long, fingerprint long, bands array<long>, signature array<long>",
        )
    )
    filled = sketches.where("n_shingles > 0 and id is not null")
    equal = settle(
        filled.groupBy("n_shingles", "fingerprint")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    classes = sketches.join(equal, ["n_shingles", "fingerprint"], "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first")
    )
    copies = classes.where("id <> first").select("id")
    members = filled.join(copies, "id", "left_anti").select("id", F.explode("bands").alias("band"))
    buckets = settle(
        members.groupBy("band")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .where("low < high")
    )
    members = settle(members.join(buckets, "band").distinct())

    candidates = settle(members.select("id").distinct())
    signed = settle(sketches.join(candidates, "id", "left_semi").select("id", "signature", "n_shingles").dropDuplicates(["id"]))
    sets = settle(
        texts.join(candidates, "id", "left_semi")
        .dropDuplicates(["id"])
        .mapInArrow(lambda batches: _sets(batches, shingle_words), "id long, shingles array<int>")
    )

    estimate = estimated_similarity(F.col("signature_a"), F.col("signature_b"))
    near = settle(
        members.select(F.explode(F.array("low", "high")).alias("a"), F.col("id").alias("b"))
        .where("a <> b")
        .distinct()
        .join(_named(signed, "_a"), F.col("a") == F.col("id_a"))
        .join(_named(signed, "_b"), F.col("b") == F.col("id_b"))
        .where(_promising(min_percent))
        .select("a", "b", estimate.alias("estimate"))
    )
    best = near.groupBy("b").agg(F.max(F.struct("estimate", "a")).alias("best")).select("best.a", "b")
    groups = connected_components(_confirm(best, sets, min_percent))
    between = (
        near.join(_named(groups, "_a"), F.col("a") == F.col("id_a"), "left")
        .join(_named(groups, "_b"), F.col("b") == F.col("id_b"), "left")
        .where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b"))
        .select("a", "b")
    )
    groups = _joined(groups, _confirm(between, sets, min_percent))

    group = F.coalesce("component", "id").alias("group")
    placed = settle(members.select("band", "id").join(groups, "id", "left").select("band", "id", group))
    of_band = settle(placed.groupBy("band", "group").count())
    largest = settle(
        of_band.groupBy("band")
        .agg(F.max(F.struct("count", "group")).alias("top"), F.count("*").alias("n"))
        .where("n > 1")
        .select("band", F.col("top.group").alias("main"))
    )
    outside = placed.join(largest, "band").where("group <> main").select("id").distinct()
    rare = _rare_shingles(sets.join(groups, "id", "left").select("id", "shingles", group), min_percent)
    meetings = settle(_meetings(rare.join(outside, "id", "left_semi"), rare, min_percent))
    bridges = _confirm(
        meetings.join(_named(signed, "_a"), F.col("a") == F.col("id_a"))
        .join(_named(signed, "_b"), F.col("b") == F.col("id_b"))
        .where(_promising(min_percent))
        .select("a", "b"),
        sets,
        min_percent,
    )
    groups = _joined(groups, bridges)

    component = F.coalesce("component", "first")
    return (
        classes.withColumnRenamed("id", "doc_id")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one document, that with the smallest id, of each group."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, min_percent=min_percent)
    extra = found.where("not kept").select(F.col("doc_id").alias(id_col))
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)
