"""Remove text that already stood earlier in the corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier
in the same text or in a text with a smaller id.

Sorting every suffix of a corpus would move each byte a hundred times. So each
string first gets an anchor: the ``length / 3`` bytes inside it with the
smallest hash. Equal strings have equal anchors, at the same place.

1. Strings in a row with one anchor form a stretch. Stretches are sorted by
   range over all tasks, so those with one anchor become neighbours. One whose
   anchor comes only once cannot repeat and is done.
2. Of equal stretches the first copy stays; all later ones go.
3. Stretches that differ but share an anchor, as at the edges of a copied
   passage, are fetched from their texts. Their suffixes are sorted, so that
   equal strings become neighbours, and all but the first of them go.
4. An anchor with very many different stretches is too much for one task. These
   are cut into a few pieces, each of strings with the anchor at about the same
   place. All strings of a piece share more bytes than the anchor, and these
   take its part: steps 1 and 2 settle most pieces, and what is still too much
   is cut again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.suffixes import sort_suffixes
from shoplens.llm.tables import settle
from shoplens.llm.words import mix, text_blocks

#: Bytes of text worked on at a time.
BLOCK_BYTES = 1 << 20
#: Stretches whose suffixes one task sorts together, about.
STRETCHES = 10_000
#: A place packs a mark of the text, the start of a stretch and its number of strings.
MARK_BITS, START_BITS, COUNT_BITS = 16, 35, 12
#: Stretches in this order have those with one anchor, and equal ones, side by side.
KEY = ["anchor", "whole", "doc", "place"]

_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_RADIX = 0x9E3779B97F4A7C15
_POWER = np.cumprod(np.full(BLOCK_BYTES + 4096, _RADIX, np.uint64))
_INVERSE = np.cumprod(np.full(BLOCK_BYTES + 4096, pow(_RADIX, -1, 1 << 64), np.uint64))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of strings, and the bounds of each."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on."""
    hashes, done = _BYTE[data], 1
    while done < size:
        step = min(done, size - done)
        hashes = hashes[:-step] * np.uint64(_RADIX + 2 * done) + hashes[step:]
        done += step
    return mix(hashes)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Strings of ``length`` bytes inside texts, in a row with one anchor each time.

    Yields arrays of starts in ``data``, numbers of strings, hashes of the
    anchors and hashes of all bytes of the stretches.
    """
    anchor = max(length // 3, 1)
    low_bits = np.uint64((1 << 22) - 1)
    for low in range(0, len(data), BLOCK_BYTES):
        part = data[low : low + BLOCK_BYTES + length - 1]
        if len(part) < length:
            return
        hashes = _hashes(part, anchor)
        ranked = (hashes & ~low_bits) | np.arange(len(hashes), dtype=np.uint64)
        at = (_least(ranked, length - anchor + 1) & low_bits).astype(np.int64)
        inside = np.ones(len(at), bool)
        ends = bounds[np.searchsorted(bounds, low, side="right") : np.searchsorted(bounds, low + len(part))] - low
        crossing = (ends[:, None] - np.arange(1, length)).ravel()
        inside[crossing[(crossing >= 0) & (crossing < len(at))]] = False
        starts = np.flatnonzero(inside)
        if not len(starts):
            continue
        at = at[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (at[1:] != at[:-1]) | (np.diff(starts) > 1)
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(starts)))
        starts = starts[first]
        totals = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * _POWER[: len(part)], out=totals[1:])
        whole = (totals[starts + counts + length - 1] - totals[starts]) * _INVERSE[starts]
        yield starts + low, counts, hashes[at[first]], mix(whole + counts.astype(np.uint64))


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = _bytes_of(batch.column("text"))
        docs = batch.column("doc").to_numpy()
        marks = batch.column("mark").to_numpy().astype(np.int64) << (START_BITS + COUNT_BITS)
        for starts, counts, anchors, whole in stretches(data, bounds, length):
            text = np.searchsorted(bounds, starts, side="right") - 1
            place = marks[text] + ((starts - bounds[text]) << COUNT_BITS) + counts
            columns = [anchors.view(np.int64), whole.view(np.int64), docs[text], place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], KEY)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through sorted stretches; return later copies, and first ones that may have rivals.

    Copies keep only ``doc`` and ``place``. The range of a task may begin or end
    between neighbours, so the stretches at its edges count as first ones with
    rivals.
    """
    before = None  # the first stretch of the last kind
    told, edge = False, None  # whether it was returned, and the first anchor
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if before is None else pa.concat_batches([before, batch])
        rows = np.stack([batch.column(name).to_numpy() for name in KEY])
        edge = rows[0, 0] if edge is None else edge
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        first = np.flatnonzero(new)
        kind = np.cumsum(new) - 1
        copy = np.flatnonzero((rows[2:] != rows[2:, first[kind]]).any(axis=0))
        anchors = rows[0, first]
        rivals = anchors == edge
        rivals[1:] |= anchors[1:] == anchors[:-1]
        rivals[:-1] |= anchors[1:] == anchors[:-1]
        rivals[0], told = rivals[0] and not told, bool(rivals[-1]) or told and len(first) == 1
        before = batch.slice(first[-1], 1)
        out = np.concatenate([copy, first[rivals]])
        full = pa.array(out, mask=np.arange(len(out)) < len(copy))
        names = batch.schema.names
        columns = [batch.column(name).take(pa.array(out) if name in ("doc", "place") else full) for name in names]
        yield pa.RecordBatch.from_arrays(columns, names)
    if before is not None and not told:
        yield pa.RecordBatch.from_arrays(before.columns, before.schema.names)


def _meet(stretches: DataFrame) -> DataFrame:
    """Later copies of stretches, without ``anchor``, and first ones that may have rivals."""
    schema = ", ".join(f"{name} {kind}" for name, kind in stretches.dtypes)
    return settle(stretches.repartitionByRange(*KEY).sortWithinPartitions(*KEY).mapInArrow(_neighbours, schema))


def _crowds(first: DataFrame, per_task: int) -> DataFrame:
    """Anchors with more than ``per_task`` different stretches; there are few of them."""
    return settle(first.groupBy("anchor").count().where(F.col("count") > per_task).select("anchor", F.lit(True).alias("crowded")))


def _reaches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Add ``reach``, the number of bytes that a stretch has before its anchor."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, bounds = _bytes_of(batch.column("text"))
        hashes = _hashes(data, max(length // 3, 1)).view(np.int64)
        row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[: len(hashes)]
        found = np.flatnonzero(hashes == batch.column("anchor").to_numpy()[row])
        _, first = np.unique(row[found], return_index=True)
        yield batch.append_column("reach", pa.array(found[first] - bounds[:-1]))


def _pieces(stretches: DataFrame, length: int, width: int) -> DataFrame:
    """Cut stretches so that ``reach`` differs by less than ``width`` among the strings of a piece.

    Equal strings have equal reaches, so they come into pieces of one number.
    The new ``anchor`` stands for this number and the bytes that all strings of
    the piece share.
    """
    reach, low = F.col("reach"), F.col("part") * width
    least = reach - _count(F.col("place")) + 1
    parts = F.sequence(F.floor(least / width), F.floor(reach / width))
    longest = F.least(reach, low + width - 1)
    skipped, count = reach - longest, longest - F.greatest(least, low) + 1
    return (
        stretches.withColumn("part", F.explode(parts))
        .select(
            F.xxhash64("part", F.substr("text", (reach - low + 1).cast("int"), F.lit(length - width + 1))).alias("anchor"),
            "doc",
            (F.col("place") - _count(F.col("place")) + skipped * (1 << COUNT_BITS) + count).alias("place"),
            longest.alias("reach"),
            F.substr("text", (skipped + 1).cast("int"), (count + length - 1).cast("int")).alias("text"),
        )
        .select("anchor", F.xxhash64("text").alias("whole"), "doc", "place", "reach", "text")
    )


def _sorted_out(stretches: pa.Table, length: int) -> pa.Table:
    """Sort all strings of some stretches; return those that stood earlier, in runs."""
    stretches = stretches.sort_by([("doc", "ascending"), ("place", "ascending")])
    docs, places = stretches.column("doc").to_numpy(), stretches.column("place").to_numpy()
    new = np.ones(len(docs), bool)  # rows that repeat a text bring its stretches again
    new[1:] = (docs[1:] != docs[:-1]) | (places[1:] != places[:-1])
    stretches, docs, places = stretches.filter(pa.array(new)), docs[new], places[new]
    data, bounds = _bytes_of(stretches.column("text").combine_chunks())
    counts = np.diff(bounds) - length + 1
    row = np.repeat(np.arange(len(counts)), counts)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, same = sort_suffixes(data.tobytes(), bounds[row] + shift, length)
    repeated = np.zeros(len(row), bool)
    repeated[order[same]] = True

    begins = repeated.copy()
    begins[1:] &= ~(repeated[:-1] & (row[1:] == row[:-1]))
    first = np.flatnonzero(begins)
    of_run = np.cumsum(begins)[repeated] - 1
    starts = (places[row[first]] >> COUNT_BITS) + shift[first]
    return pa.table({"doc": docs[row[first]], "place": (starts << COUNT_BITS) + np.bincount(of_run, minlength=len(first))})


def _sort(stretches: DataFrame, length: int, per_task: int) -> DataFrame:
    """Sort the strings of stretches with one anchor together, many anchors in each task."""
    buckets = max(stretches.count() // per_task, 1)
    return (
        stretches.withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
        .select("bucket", "doc", "place", "text")
        .groupBy("bucket")
        .applyInArrow(lambda table: _sorted_out(table, length), "doc long, place long")
    )


def _start(place: Column) -> Column:
    return F.shiftright(place, COUNT_BITS).bitwiseAND((1 << START_BITS) - 1)


def _count(place: Column) -> Column:
    return place.bitwiseAND((1 << COUNT_BITS) - 1)


def _mark(place: Column) -> Column:
    return F.shiftright(place, START_BITS + COUNT_BITS).cast("int")


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.set_column(2, "text", batch.column("text").cast(pa.large_binary())), "text"):
            data, bounds = _bytes_of(block.column("text"))
            lists = block.column("places")
            places = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            starts = bounds[text] + (places >> COUNT_BITS & (1 << START_BITS) - 1)
            ends = starts + (places & (1 << COUNT_BITS) - 1) + length - 1
            cover = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
            gone = np.cumsum(cover)[:-1] > 0
            first, last = gone.copy(), gone.copy()
            edges = bounds[(bounds > 0) & (bounds < len(data))]
            first[1:] &= ~gone[:-1]
            last[:-1] &= ~gone[1:]
            first[edges], last[edges - 1] = gone[edges], gone[edges - 1]
            first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
            of_text = np.searchsorted(first, bounds)
            base = np.repeat(bounds[:-1], np.diff(of_text))
            spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], ["start", "end"])
            kept = np.concatenate([[0], np.cumsum(~gone)])[bounds]
            rest = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(lists), [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone].tobytes())]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("id"),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), spans),
                    rest.cast(pa.binary()),
                ],
                ["doc_id", "n_bytes", "removed", "kept"],
            )


def remove_repeats(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 100, per_task: int = STRETCHES
) -> DataFrame:
    """Remove all bytes covered by a string of ``length`` bytes that also starts earlier.

    Texts are compared as UTF-8 bytes in the order of their ids; strings never
    cross texts. Repeats are judged on the texts as given, not on what is left.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (start
    and end of each removed run, in bytes) and ``kept``, the bytes that are left.
    These may begin or end inside a character.

    Null and empty texts keep nothing and lose nothing. A null id comes after
    all others. Rows with equal id and text count as one text and each give its
    result; different texts with one id are taken in a fixed order. Other
    columns are ignored.
    """
    if not 3 <= length < 1 << COUNT_BITS:
        raise ValueError(f"length must be 3 to {(1 << COUNT_BITS) - 1}, not {length}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.cast("binary").alias("text")).select(
        "id",
        F.coalesce("id", F.lit((1 << 63) - 1)).alias("doc"),
        F.pmod(F.xxhash64("text"), F.lit(1 << MARK_BITS)).cast("int").alias("mark"),
        "text",
    )
    found = _meet(
        texts.select("doc", "mark", "text").mapInArrow(
            lambda batches: _stretches(batches, length), "anchor long, whole long, doc long, place long"
        )
    )
    repeats = found.where("anchor is null").select("doc", "place")
    first = found.where("anchor is not null")
    crowds = _crowds(first, per_task)
    wanted = (
        first.join(F.broadcast(crowds), "anchor", "left")
        .groupBy("doc", _mark(F.col("place")).alias("mark"))
        .agg(F.collect_list(F.struct("anchor", "place", "crowded")).alias("wanted"))
    )
    fetched = settle(
        texts.join(wanted, ["doc", "mark"])
        .select("doc", "text", F.explode("wanted").alias("w"))
        .select(
            "w.anchor",
            "doc",
            "w.place",
            "w.crowded",
            F.substr("text", _start(F.col("w.place")) + 1, _count(F.col("w.place")) + length - 1).alias("text"),
        )
    )
    columns = ["anchor", "doc", "place", "text"]
    few = fetched.where("crowded is null").select(columns)
    many = fetched.where("crowded").select(columns)
    many = many.mapInArrow(
        lambda batches: _reaches(batches, length), "anchor long, doc long, place long, text binary, reach long"
    )
    width = length - max(length // 3, 1) + 1
    while width > 1 and not crowds.isEmpty():
        width = max(width // 4, 1)
        found = _meet(_pieces(many, length, width))
        repeats = repeats.union(found.where("anchor is null").select("doc", "place"))
        first = found.where("anchor is not null")
        crowds = _crowds(first, per_task)
        few = few.union(first.join(F.broadcast(crowds), "anchor", "left_anti").select(columns))
        many = first.join(F.broadcast(crowds), "anchor", "left_semi")
    if not crowds.isEmpty():  # equal strings by now, one from each task that met them
        few = few.union(many.select(columns))

    repeats = repeats.union(_sort(few, length, per_task))
    of_text = repeats.groupBy("doc", _mark(F.col("place")).alias("mark")).agg(F.collect_list("place").alias("places"))
    return (
        texts.join(of_text, ["doc", "mark"], "left")
        .select("id", "places", "text")
        .mapInArrow(
            lambda batches: _cut(batches, length),
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )
