"""Corpus operators on small made-up texts, against brute force and the
tokenizer libraries."""

import base64
import itertools
import os
import random
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import byte_bpe, decontaminate, languages, near_dups, quality, token_counts, token_files

SCHEMA = "doc_id long, text string, score string, id string"  # the last two clash with inner names
ODD = [
    None, "", " ", "a  b   c ", " \n\n x", "don't WE'LL", "x y　z\x1c", "a▁b ▁", "<|endoftext|> <s>",
    "İΣΣ ²x é É's don't! İ! \u0958! ÑANDÚ.", "🙂🙂 a\x00b", "x" * 3000, "नमस्ते दुनिया", "a" * 70 + " " * 30 + "b",
]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)


def made_up(n, seed):
    letters = random.Random(seed)
    return ["".join(letters.choices("abcdefgh", k=4)) for _ in range(n)]


def test_tokens_equal_the_libraries(spark, tmp_path):
    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    docs = table(spark, ODD).repartition(3)
    with open(f"{folder}/{byte_bpe.RANK_FILE}", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    known = tiktoken.Encoding("x", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.read_ranks(spark)
    for row in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, tokens), tokens).collect():
        ids = known.encode_ordinary(ODD[row.doc_id] or "")
        assert (bytes(row.ids), bytes(row.decoded)) == (struct.pack(f"<{len(ids)}I", *ids), (ODD[row.doc_id] or "").encode())

    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{token_counts.MODEL_FILE}")
    for row in token_counts.count_tokens(docs).collect():
        assert row.n_tokens == len(pieces.encode(ODD[row.doc_id] or ""))

    words, start = Tokenizer.from_file(f"{folder}/{token_files.TOKENIZER_FILE}"), 0
    token_files.write_tokens(docs, f"{tmp_path}/ids")
    for row in token_files.read_tokens(spark, f"{tmp_path}/ids").orderBy("doc_id").collect():
        assert row.ids == [*words.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert row.start == start
        start += row.n_tokens
    assert start


def test_remembered_words_stay_right_and_take_little_memory():
    def encode(word):
        return struct.pack(f"<{len(word)}i", *map(ord, word))

    rng, words = random.Random(8), sorted({*made_up(400, 7), "", "é"})
    known = token_files.WordIds(encode, entries=150)
    for size in [0, 100, 100, 0, *rng.choices(range(120), k=40), 200, 10]:
        block = rng.sample(words, size)
        assert known.look_up(pa.array(block, pa.large_string())).to_pylist() == [[*map(ord, word)] for word in block]
        assert len(known.words) <= max(150, size)
    assert known.look_up(pa.array(block, pa.large_string())).to_pylist() == [[*map(ord, word)] for word in block]

    n = 100_000
    block = pa.array([f"{i:08}" for i in range(n)], pa.large_string())
    tracemalloc.start()
    arrow = pa.total_allocated_bytes()
    known = token_files.WordIds(lambda word: encode(word[:4]))
    known.look_up(block)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert len(known.words) == n
    assert held < 80 * n  # a dict of strings takes more than 150 bytes a word


def test_near_duplicates_equal_brute_force(spark):
    base, rng = made_up(60, 1), random.Random(2)
    texts = [None, "", "one", "One", "one two"]
    for _ in range(60):  # near copies with up to eight words replaced
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(60)] = rng.choice("pqrstuvw")
        texts.append(" ".join(words))
    texts += texts[5:8]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_dups.near_duplicates(table(spark, texts), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }
    assert near_dups.near_duplicates(table(spark, [])).isEmpty()


def test_small_sets_are_compared_in_full(spark):
    # The signatures of these made-up texts, with and without the last word, look less alike than the texts are.
    longer = ["beeh gffc hfdd hebb fehb", "ffag egaa fchc dceb hchh", "dffa fdeb aecg hehc ccca", "hfcb bbgg afch gaad feha"]
    texts = [text for whole in longer for text in (whole[:-5], whole)]
    found = near_dups.near_duplicates(table(spark, texts), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_lower_limits_find_their_pairs_too(spark):
    assert (near_dups.band_rows(80), near_dups.band_rows(95)) == (6, 6)
    words, texts = [f"w{i}" for i in range(3000)], []
    for i in range(0, 3000, 60):  # pairs that share 30 of 60 words
        texts += [" ".join(words[i : i + 45]), " ".join(words[i + 15 : i + 60])]
    found = near_dups.near_duplicates(table(spark, texts), shingle_words=1, min_percent=50).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(len(texts))}
    with pytest.raises(ValueError):
        near_dups.near_duplicates(table(spark, texts), min_percent=1)


def test_only_promising_sets_meet_and_no_link_is_missed(spark):
    rng = random.Random(6)
    sets = []
    for _ in range(150):  # copies of one set with up to three tenths replaced, of unlike sizes
        kept = rng.sample(range(100), 100 - rng.randrange(31))
        sets.append(sorted(kept + [rng.randrange(1000, 1 << 30) for _ in range(100 - len(kept) - rng.randrange(-3, 3))]))
    rows = [(i, s, i % 140) for i, s in enumerate(sets)]
    rare = near_dups._rare_shingles(spark.createDataFrame(rows, "id long, shingles array<int>, group long"), 80)
    met = {(r.a, r.b) for r in near_dups._meetings(rare, rare, 80).collect()}
    pairs = [(a, b) for a, b in itertools.permutations(range(150), 2) if a % 140 != b % 140]
    similar = {(a, b) for a, b in pairs if 5 * len({*sets[a]} & {*sets[b]}) >= 4 * len({*sets[a], *sets[b]})}
    assert similar and similar <= met < set(pairs)
    assert len(met) < len(pairs) / 2


def test_every_two_replaced_words_are_survived():
    words = np.arange(decontaminate.WINDOW, dtype=np.uint64)
    bounds = np.array([0, len(words)])
    whole = {int(x) for hashes, _ in decontaminate.seeds(words, bounds) for x in hashes}
    for replaced in itertools.combinations(range(len(words)), decontaminate.SUBSTITUTIONS):
        other = words.copy()
        other[list(replaced)] += np.uint64(1000)
        assert whole & {int(x) for hashes, _ in decontaminate.seeds(other, bounds) for x in hashes}


def test_benchmark_items_are_found_with_replaced_words(spark):
    item, noise = made_up(16, 3), made_up(200, 4)
    changed = list(item)
    changed[4] = changed[9] = "new"
    apart = [w if i % 3 else "new" for i, w in enumerate(item)]
    texts = [" ".join(noise + item), " ".join(changed + noise).upper(), " ".join(noise), " ".join(noise + apart), None]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(table(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.doc_word, r.n_words, r.n_equal) for r in found} == {(0, 7, 200, 16, 16), (1, 7, 0, 16, 14)}
    left = decontaminate.drop_contaminated(table(spark, texts), items)
    assert left.columns == ["doc_id", "text", "score", "id"]
    assert {r.doc_id for r in left.collect()} == {2, 3, 4}


def holds(text, item):
    """Whether ``item`` leaks into ``text``, by trying every place."""
    window = min(len(item), decontaminate.WINDOW)
    replaced = 2 if window == decontaminate.WINDOW else int(window >= decontaminate.SHORTEST)
    return any(
        sum(x != y for x, y in zip(text[at : at + window], item[start : start + window])) <= replaced
        for start in range(len(item) - window + 1)
        for at in range(len(text) - window + 1)
    )


def test_benchmark_overlaps_equal_brute_force(spark):
    """Words repeat a lot here, so documents and items align in many ways."""
    rng = random.Random(11)
    texts = [rng.choices("ab", [9, 1], k=rng.randint(0, 60)) for _ in range(40)] + [["a"] * 4000]
    items = [rng.choices("ab", [4, 1], k=n) for n in (1, 3, 9, 10, 11, 12, 13, 14, 20, 30) for _ in range(2)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    docs = table(spark, [" ".join(text) for text in texts])
    found = decontaminate.benchmark_overlaps(docs.union(docs.limit(9)), benchmark).collect()
    expected = [(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if holds(text, item)]
    assert 100 < len(expected) < len(texts) * len(items)
    assert sorted((r.doc_id, r.item_id) for r in found) == expected
    for docs, benchmark in ((docs.limit(0), benchmark), (docs, benchmark.limit(0))):
        assert decontaminate.benchmark_overlaps(docs, benchmark).isEmpty()


def test_short_benchmark_items_are_found_word_for_word(spark):
    noise = made_up(60, 5)
    items = [[f"w{n}x{i}" for i in range(n)] for n in range(1, 10)]  # 1 to 9 words
    texts = [" ".join(noise + item + noise[:9] + item).upper() for item in items]
    texts += [" ".join([*noise, *item[:-1], "new"]) for item in items] + [" ".join(noise)]
    benchmark = spark.createDataFrame([(len(item), " ".join(item)) for item in items], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.doc_word, r.item_word, r.n_words, r.n_equal) for r in found) == [
        (n - 1, n, 69 + n, 0, n, n) for n in range(1, 10)
    ]
    left = decontaminate.drop_contaminated(table(spark, texts), benchmark).collect()
    assert {r.doc_id for r in left} == {*range(19)} - {*range(4, 9)}


def test_expected_counts_sum_over_all_segmentations():
    chances = {"▁a": 0.2, "▁": 0.1, "a": 0.3, "ab": 0.1, "b": 0.2}
    ways = {("▁a", "b"): 0.04, ("▁", "a", "b"): 0.006, ("▁", "ab"): 0.01}
    total = sum(ways.values())
    pieces, values = languages.Pieces(list(chances)), np.array(list(chances.values()))
    counts = languages.expected_counts(["ab", "b"], np.array([2.0, 0.0]), pieces, values)
    assert counts == pytest.approx([2 * sum(p * way.count(piece) for way, p in ways.items()) / total for piece in chances])
    model = languages.LanguageModel(["x"], pieces, values[:, None])
    strange = 0.1 * languages.STRANGE_LETTER * 0.2  # the vocabulary lacks the first letter
    assert model.word_scores(["ab", "éb", "b"])[:, 0] == pytest.approx(np.log([total, strange, 0.02]))


def test_training_rows_are_searched_by_all_tasks(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(quality, "settle", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int")
    quality.learn_quality(table(spark, ["some text", "more text"]), labels)
    assert "Repartition 4, true" in plans[0] and "Repartition 4, false" not in plans[0]


def test_models_hold_on_unseen_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = languages.learn_languages(docs.where(~unseen), sample_docs=60)
    found = languages.predict_languages(docs.where(unseen), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = {r.doc_id: r.lang_pred for r in languages.predict_languages(table(spark, [None, "", "12 !", "² ½"]), model).collect()}
    assert odd == {0: "und", 1: "und", 2: "und", 3: "und"}
    nothing = languages.learn_languages(docs.where("false"))
    assert {r.lang_pred for r in languages.predict_languages(table(spark, ["word", None]), nothing).collect()} == {"und"}

    rules = quality.learn_quality(docs, labels.where(~unseen))
    scored = quality.score_quality(docs.where(unseen), rules).join(labels, "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    assert quality.score_quality(table(spark, [None, ""]), rules).where("score between 0 and 1").count() == 2
