"""Sorting of suffixes and removal of repeated text against plain searches."""

import random

import numpy as np

from shoplens.llm import repeated_text, tables
from shoplens.llm.repeated_text import remove_repeats
from shoplens.llm.suffixes import sort_suffixes


def test_suffixes_are_sorted():
    rng = random.Random(2)
    for _ in range(300):
        data = bytes(rng.randrange(rng.choice([1, 2, 4, 250])) for _ in range(rng.randint(1, 400))) * rng.choice([1, 3])
        length = min(rng.choice([1, 3, 8, 63, 64, 65, 100]), len(data))
        starts = [i for i in range(len(data) - length + 1) if rng.random() < 0.8] or [0]
        order, same = sort_suffixes(data, np.array(starts), length)
        strings = [data[i : i + length] for i in starts]
        expected = sorted(range(len(strings)), key=lambda i: (strings[i], i))
        assert order.tolist() == expected
        assert same.tolist() == [i > 0 and strings[expected[i]] == strings[expected[i - 1]] for i in range(len(expected))]


def plain_removal(texts, length):
    """Removed places by id, remembering every string seen so far."""
    seen, gone = set(), {}
    for key, text in texts:
        gone[key] = set()
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                gone[key] |= set(range(start, start + length))
            seen.add(text[start : start + length])
    return gone


def check(spark, texts, **how):
    """``texts`` maps ids to texts."""
    frame = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, place int").repartition(3)
    length = how.get("length", 100)
    plain = {k: (v or "").encode() for k, v in sorted(texts.items())}
    gone = plain_removal(plain.items(), length)
    found = remove_repeats(frame, **how).collect()
    assert len(found) == len(texts)
    for r in found:
        spans = [(s.start, s.end) for s in r.removed]
        assert r.n_bytes == len(plain[r.doc_id])
        assert {i for a, b in spans for i in range(a, b)} == gone[r.doc_id]
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))
        assert bytes(r.kept) == bytes(c for i, c in enumerate(plain[r.doc_id]) if i not in gone[r.doc_id])


def test_removal_equals_plain_search(spark):
    rng = random.Random(6)
    letters = "abcdefgh é\n"
    passages = ["".join(rng.choice(letters) for _ in range(n)) for n in (30, 60, 99, 140)]
    texts = {}
    for key in rng.sample(range(-50, 1000), 60):
        parts = [rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(rng.randint(0, 8))]
        texts[key] = "".join(parts)
    texts |= {2000: None, 2001: "", 2002: "a" * 700, 2003: "a" * 300, 2004: passages[3] * 4}
    check(spark, texts, length=40)
    check(spark, texts, length=40, per_task=3)  # every anchor with rivals is dealt out


def test_long_texts_and_common_passages(spark):
    rng = random.Random(7)
    passage = "".join(rng.choices("abcdefghij ", k=150))
    texts = {k: f"{rng.random()} {passage} {rng.random()}" for k in range(300)}
    texts[500] = "".join(rng.choices("abcdefghij ", k=1_300_000)) + passage  # more than one block of bytes
    texts[501] = texts[500][1_040_000:1_060_000]
    check(spark, texts, per_task=50)


def test_repeated_ids_and_empty_tables(spark):
    text = "".join(random.Random(8).choices("abcdefghij ", k=120))
    rows = [(1, text), (1, text), (1, None), (2, text[:110]), (None, text), (None, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 99, r.n_bytes, len(r.kept)) for r in remove_repeats(frame).collect())
    assert found == [(1, 0, 0), (1, 120, 120), (1, 120, 120), (2, 110, 0), (99, 1, 1), (99, 120, 0)]
    assert remove_repeats(frame.limit(0)).collect() == []


def test_one_line_in_many_texts_stores_few_rows(spark, monkeypatch):
    stored = []

    def settle(frame):
        stored.append(tables.settle(frame))
        return stored[-1]

    monkeypatch.setattr(repeated_text, "settle", settle)
    rng = random.Random(9)
    line = "".join(rng.choices("abcdefghij ", k=90))
    texts = {k: "".join(rng.choices("abcdefghij ", k=60)) + line + "".join(rng.choices("abcdefghij ", k=60)) for k in range(400)}
    check(spark, texts, per_task=40)
    assert max(frame.count() for frame in stored) < 12 * len(texts)  # each text has about 80 strings with a part of the line
