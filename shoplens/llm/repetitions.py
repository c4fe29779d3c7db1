"""Stretches of words that repeat with a fixed period, such as pasted loops.

A run is a longest stretch in which words ``period`` apart are equal, for the
smallest such period. Runs are located at dyadic scales. At scale ``B`` the
words are cut into blocks of ``B``; a run with a period of about 2 to 4 ``B``
holds a whole block that comes again one period later. Where a block comes
again within the window behind it, the sum of squared differences between the
two is zero. One convolution gives these sums for all distances; it is taken by
a number-theoretic transform, so they are exact integers. Each distance found
is then followed to both sides, word by word, as far as the period holds.

Texts do not depend on each other: no shuffle takes place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import mix, text_blocks

#: Words at least in a reported run.
MIN_WORDS = 12
#: A prime with roots of unity for all transform lengths up to 2^23, and a generator.
PRIME, GENERATOR = 998244353, 3
#: Words that one set of transforms covers, to keep the arrays of a task small.
TRANSFORM_WORDS = 1 << 18

_ROOTS: dict[tuple[int, bool], np.ndarray] = {}


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``."""
    if (size, inverse) not in _ROOTS:
        root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
        root = pow(root, -1, PRIME) if inverse else root
        powers = np.ones(1, np.uint64)
        while 2 * len(powers) < size:
            powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
        _ROOTS[size, inverse] = powers
    return _ROOTS[size, inverse]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; the length is a power of two."""
    count, size = rows.shape
    prime = np.uint64(PRIME)
    out = rows.reshape(count, size, 1)
    # Even and odd places come together in steps, so no bit reversal is needed.
    while out.shape[1] > 1:
        half = out.shape[1] // 2
        twiddle = _roots(2 * out.shape[2], inverse)
        low, high = out[:, :half], out[:, half:] * twiddle % prime
        out = np.concatenate([(low + high) % prime, (low + prime - high) % prime], axis=2)
    out = out.reshape(count, size)
    return out * np.uint64(pow(size, -1, PRIME)) % prime if inverse else out


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences between each block and its window, at every place.

    Entry ``j`` of a row compares the block with the window from place ``j``
    on. Values must be small enough for the sums to stay below the prime.
    """
    width, length = blocks.shape[1], windows.shape[1]
    size = 1 << (length - 1).bit_length()
    padded = np.zeros((2, len(blocks), size), np.uint64)
    padded[0, :, :width] = blocks[:, ::-1]
    padded[1, :, :length] = windows
    product = transform(padded[0]) * transform(padded[1]) % np.uint64(PRIME)
    both = transform(product, inverse=True)[:, width - 1 : length].astype(np.int64)
    squares = np.zeros((len(windows), length + 1), np.int64)
    np.cumsum(windows.astype(np.int64) ** 2, axis=1, out=squares[:, 1:])
    own = (blocks.astype(np.int64) ** 2).sum(axis=1)[:, None]
    return own + squares[:, width:] - squares[:, :-width] - 2 * both


def _next_places(words: np.ndarray) -> np.ndarray:
    """How far behind each word the same word comes next (very far: never)."""
    order = np.argsort(words, kind="stable")
    ahead = np.full(len(words), len(words) * 4 + 8)
    same = words[order[1:]] == words[order[:-1]]
    ahead[order[:-1][same]] = np.diff(order)[same]
    return ahead


def _seeds(words: np.ndarray, ahead: np.ndarray, width: int, least: int, settled: np.ndarray) -> np.ndarray:
    """Starts of blocks and the distances, ``least`` to 4 ``width`` - 2, at which they come again.

    ``settled`` gives for each word the end of a known run that holds it and
    whose period is at most ``width``. Inside such a run a block can only come
    again after multiples of its period.
    """
    most = 4 * width - 2
    blocks = len(words) // width
    starts = np.arange(blocks) * width
    reach = np.where(settled[starts] >= starts + width, settled[starts], 0)
    # A word that does not come again so soon rules its block out.
    open_ = (ahead[: blocks * width].reshape(blocks, width).max(axis=1) <= most) & (reach < starts + width + most)
    starts, reach = starts[open_], reach[open_]
    # So few values that no sum reaches the prime; equal ones are told apart later.
    values = mix(words.astype(np.uint64)) % np.uint64(min(int((PRIME / width) ** 0.5), 1 << 15))
    values = np.concatenate([values, np.zeros(width + most, np.uint64)])
    found = [np.zeros((0, 2), np.int64)]
    step = max(TRANSFORM_WORDS // (4 * width), 1)
    for i in range(0, len(starts), step):
        at = starts[i : i + step, None]
        sums = mismatches(values[at + np.arange(width)], values[at + np.arange(least, most + width)])
        row, place = np.nonzero(sums == 0)
        start, distance = at[row, 0], place + least
        new = (start + width + distance <= len(words)) & (start + width + distance > reach[i : i + step][row])
        found.append(np.stack([start[new], distance[new]], axis=1))
    return np.concatenate(found)


def _extend(words: np.ndarray, period: int, starts: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """The longest stretches of this period around blocks that come again after it."""
    breaks = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period]), [len(words) - period]])
    after = np.unique(np.searchsorted(breaks, starts))
    first, last = breaks[after - 1] + 1, breaks[after] + period
    long = last - first >= 2 * period
    return [(int(a), int(b), period) for a, b in zip(first[long], last[long])]


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Runs of at least ``min_words`` words and two periods in many texts at once.

    ``words`` holds small integers, equal for equal words; text ``i`` is
    ``words[bounds[i]:bounds[i + 1]]``. Returns rows of start, end and period,
    by start and then period; places count from the start of ``words``.
    """
    n, sizes = len(words), np.diff(bounds)
    runs: dict[tuple[int, int], int] = {}
    if n == 0:
        return np.zeros((0, 3), np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    own = words.astype(np.int64) + text * (int(words.max()) + 1)  # texts share no word
    ahead = _next_places(own)
    settled = np.zeros(n, np.int64)
    width, least, known = 2, 1, []
    while 2 * least <= sizes.max():
        for run in [r for r in known if r[2] <= width]:
            settled[run[0] : run[1]] = np.maximum(settled[run[0] : run[1]], run[1])
        known = [r for r in known if r[2] > width]
        seeds = _seeds(own, ahead, width, least, settled)
        seeds = seeds[text[seeds[:, 0]] == text[np.minimum(seeds.sum(axis=1), n - 1)]]
        seeds = seeds[np.lexsort((seeds[:, 0], seeds[:, 1], text[seeds[:, 0]]))]
        pair = np.stack([text[seeds[:, 0]], seeds[:, 1]], axis=1)
        cuts = np.flatnonzero((pair[1:] != pair[:-1]).any(axis=1)) + 1
        for group in np.split(seeds, cuts) if len(seeds) else []:
            low, high = bounds[text[group[0, 0]]], bounds[text[group[0, 0]] + 1]
            for a, b, period in _extend(own[low:high], int(group[0, 1]), group[:, 0] - low, width):
                if runs.setdefault((a + low, b + low), period) == period:  # smaller periods come first
                    known.append((a + low, b + low, period))
        least, width = 4 * width - 1, 2 * width
    rows = np.array([(a, b, p) for (a, b), p in runs.items() if b - a >= min_words], np.int64).reshape(-1, 3)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _numbered(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words in order, a number for each that equal words share, and the bounds of the texts."""
    numbers: dict[bytes, int] = {}
    words, bounds = [], [0]
    for text in texts.cast(pa.large_binary()).to_pylist():
        words += (text or b"").split()
        bounds.append(len(words))
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    return words, ids, np.array(bounds)


def _described(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            words, ids, bounds = _numbered(block.column("text"))
            runs = find_runs(ids, bounds, min_words)
            repeats = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeats, runs[:, 1], -1)
            kept = np.cumsum(repeats) == 0
            collapsed = []
            for low, high in zip(bounds[:-1], bounds[1:]):
                own = words[low:high]
                if not kept[low:high].all():
                    own = [own[i] for i in np.flatnonzero(kept[low:high])]
                collapsed.append(b" ".join(own))
            first = np.searchsorted(runs[:, 0], bounds)
            start = runs[:, 0] - np.repeat(bounds[:-1], np.diff(first))
            fields = [pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
            lists = pa.ListArray.from_arrays(
                pa.array(first.astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            )
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.diff(bounds)), lists, pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Find stretches of words that repeat with a fixed period.

    Words are separated by ASCII white space and compared byte by byte.
    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (start in
    words, length and smallest period of each, by start and then period) and
    ``collapsed``, the words joined by single spaces without those that any run
    repeats after its first period. A run has at least two periods and
    ``min_words`` words. Null, empty and blank texts have no words and no runs.
    Rows with null or repeated ids each give a row; other columns are ignored.
    """
    if min_words < 5:
        raise ValueError(f"min_words must be at least 5, not {min_words}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(
        lambda batches: _described(batches, min_words),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )


def run_digest(described: DataFrame) -> DataFrame:
    """The number of runs of each text, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start, then period, counts.
    The list of runs is digested as lines of ``start,length,period``.
    """
    ordered = F.transform("runs", lambda r: F.struct(r["length"].alias("a"), (-r["start"]).alias("b"), (-r["period"]).alias("c")))
    longest = F.array_max(ordered).alias("longest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, start, period = (F.col("longest").getField(k) for k in "abc")
    digested = described.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest,
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
    return digested.select(
        "doc_id",
        "n_runs",
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
