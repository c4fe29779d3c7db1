"""Periodic runs against a plain search over all periods."""

import hashlib
import random

import numpy as np
import pytest

from shoplens.llm import repetitions


def plain_runs(words, min_words=12):
    """(start, end, smallest period) of every run, by comparing at every distance."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(2 * period, min_words) and j > i:
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted(((a, b, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rng):
    n, kinds = rng.choice([0, 1, 5, 12, 30, 100, 300]), rng.choice([1, 2, 3, 20])
    words = [rng.randrange(kinds) for _ in range(n)]
    if n and rng.random() < 0.7:
        start = rng.randrange(n)
        period = 1 + rng.randrange(max((n - start) // 2, 1))
        words[start:] = [words[start + i % period] for i in range(n - start)]
        if rng.random() < 0.5:
            words[rng.randrange(n)] = 99
    return words


def test_runs_equal_plain_search():
    rng = random.Random(4)
    for _ in range(400):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 4))]
        bounds = np.cumsum([0, *map(len, texts)])
        found = repetitions.find_runs(np.array(sum(texts, []), np.int64), bounds)
        expected = [(a + low, b + low, p) for low, text in zip(bounds, texts) for a, b, p in plain_runs(text)]
        assert [tuple(r) for r in found] == expected


def test_sums_of_squares_are_exact():
    rng = np.random.default_rng(1)
    for width, places in ((1, 1), (2, 6), (16, 48), (64, 70)):
        blocks = rng.integers(0, 3000, (3, width)).astype(np.uint64)
        windows = rng.integers(0, 3000, (3, width + places - 1)).astype(np.uint64)
        windows[1, places - 1 :] = blocks[1]
        expected = [
            [int(((w[j : j + width].astype(int) - b.astype(int)) ** 2).sum()) for j in range(places)]
            for b, w in zip(blocks, windows)
        ]
        assert repetitions.mismatches(blocks, windows).tolist() == expected


def test_long_loops_take_little_time():
    words = np.arange(400_000) % 5
    assert repetitions.find_runs(words, np.array([0, 400_000])).tolist() == [[0, 400_000, 5]]


def test_texts_of_all_kinds(spark):
    loop = "the made-up cat sat " * 5
    rows = [(1, loop, 0), (1, loop, 0), (2, None, 0), (3, "", 0), (4, " \n\t", 0), (None, "a " * 12, 0), (5, "é x\x0b" * 12, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = repetitions.periodic_runs(frame)
    values = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()))
    first = (1, 20, [(0, 20, 4)], "the made-up cat sat")
    assert values == [
        (0, 12, [(0, 12, 1)], "a"), first, first, (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""),
        (5, 12, [(0, 12, 1)], "é x"),
    ]
    digests = {r.doc_id: r for r in repetitions.run_digest(found).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(digests[1]) == (1, 1, 0, 20, 4, 5000, sha("0,20,4\n"), sha("the made-up cat sat"))
    assert tuple(digests[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert repetitions.periodic_runs(frame.limit(0)).collect() == []
    with pytest.raises(ValueError):
        repetitions.periodic_runs(frame, min_words=4)
