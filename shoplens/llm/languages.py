"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word may be cut into pieces in many ways; its probability is the sum over
all of them, which a forward pass computes without listing them. A text goes
to the language that gives the product over its words the highest value.

Probabilities are learned by expectation maximisation on the distinct words of
a bounded sample of documents whose language is known.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import hash_share, settle
from shoplens.llm.words import text_blocks

#: Documents of each language that a model learns from, at most about.
SAMPLE_DOCS = 1000
ROUNDS = 3
#: Tasks that share the sample's words; few bytes, but much work on each.
WORD_PARTS = 12
VOCABULARY_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"

#: Runs of letters; longer runs are scored in stretches.
WORD = re.compile(r"[^\W\d_]{1,40}")
#: Marks the start of a word, as in the vocabulary.
START = "▁"
#: Probability of a letter that the vocabulary lacks, in every language.
STRANGE_LETTER = 1e-7
SMOOTHING = 0.1
#: Above all code points.
LETTERS = 1 << 21
#: Letters of words scored together, and bytes of text whose distinct words are.
GROUP_LETTERS, BLOCK_BYTES = 100_000, 4 << 20


def read_pieces(path: str) -> list[str]:
    """The distinct lower-cased letter pieces of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix(START).isalpha())


class Pieces:
    """A vocabulary as a tree of its pieces' letters.

    It finds every piece at every place of many words at once. ``names[i]`` is
    piece ``i``; two more numbers stand for a letter that the vocabulary lacks
    and for a span that is no piece.
    """

    def __init__(self, names: list[str]):
        self.names, self.longest = names, max(map(len, names), default=1)
        self.strange, self.none = len(names), len(names) + 1
        steps: dict[int, int] = {}
        ends = {}
        for i, name in enumerate(names):
            node = 0
            for letter in name:
                node = steps.setdefault(node * LETTERS + ord(letter), len(steps) + 1)
            ends[node] = i
        #: The step at place i leads to node i + 1.
        self.steps = pd.Index(np.fromiter(steps, np.int64, len(steps)))
        self.piece_at = np.array([ends.get(node, self.none) for node in range(len(steps) + 1)], np.int32)

    def spans(self, letters: np.ndarray) -> np.ndarray:
        """Pieces in words of equal length, one row of code points each.

        ``out[w, end, k]`` is the piece of ``k + 1`` letters whose last letter
        is at ``end`` of word ``w``.
        """
        n_words, n = letters.shape
        out = np.full((n_words, n, min(n, self.longest)), self.none, np.int32)
        word, start = (x.ravel() for x in np.indices((n_words, n)))
        node = np.zeros(len(word), np.int64)
        for k in range(out.shape[2]):
            inside = start + k < n
            word, start, node = word[inside], start[inside], node[inside]
            node = self.steps.get_indexer(node * LETTERS + letters[word, start + k]) + 1
            found = node > 0
            word, start, node = word[found], start[found], node[found]
            out[word, start + k, k] = self.piece_at[node]
        alone = out[:, :, 0]
        alone[alone == self.none] = self.strange
        return out


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of words of equal length: their places in the list, and their
    code points with the mark of a word's start before them."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        for part in np.array_split(places, -(-len(places) * int(size) // GROUP_LETTERS)):
            text = START + START.join([words[i] for i in part])
            yield part, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64).reshape(len(part), -1)


def forward(chances: np.ndarray) -> np.ndarray:
    """Sum over all segmentations of each word's first letters.

    ``chances[w, end, k]`` holds the probabilities of the piece of ``k + 1``
    letters that ends there; ``out[w, n]`` is for the first ``n`` letters.
    """
    n_words, n, longest, width = chances.shape
    out = np.zeros((n_words, n + 1, width))
    out[:, 0] = 1
    for end in range(n):
        k = min(end + 1, longest)
        out[:, end + 1] = np.einsum("wkl,wkl->wl", out[:, end + 1 - k : end + 1][:, ::-1], chances[:, end, :k])
    return out


@dataclass(frozen=True)
class LanguageModel:
    """``chances`` has a row for each piece and a column for each language."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The log-probability of every word (a row) in each language."""
        chances = with_others(self.chances)
        out = np.empty((len(words), len(self.languages)))
        for places, letters in by_length(words):
            out[places] = np.log(np.maximum(forward(chances[self.pieces.spans(letters)])[:, -1], 1e-300))
        return out


def with_others(chances: np.ndarray) -> np.ndarray:
    """Add the rows of a letter outside the vocabulary and of no piece."""
    others = np.full((2, chances.shape[1]), STRANGE_LETTER)
    others[1] = 0
    return np.concatenate([chances, others])


def expected_counts(words: list[str], times: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur so many times,
    over all segmentations. ``chances`` has one value for each piece."""
    every = with_others(chances[:, None])
    total = np.zeros(len(every))
    for places, letters in by_length(words):
        spans = pieces.spans(letters)
        p = every[spans]
        before = forward(p)[:, :, 0]
        n, longest = spans.shape[1:]
        after = np.zeros_like(before)
        after[:, n] = times[places] / np.maximum(before[:, n], 1e-300)
        for end in range(n - 1, -1, -1):
            k = min(end + 1, longest)
            starts = slice(end + 1 - k, end + 1)
            share = p[:, end, :k, 0] * after[:, end + 1, None]
            after[:, starts] += share[:, ::-1]
            total += np.bincount(spans[:, end, :k].ravel(), (share * before[:, starts][:, ::-1]).ravel(), len(total))
    return total[: len(chances)]


def words_of(text: str | None) -> list[str]:
    """The words of a text; none if it has only signs such as ``²``."""
    words = WORD.findall((text or "").lower())
    return words if any(c.isalpha() for word in words for c in word) else []


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            counts[lang].update(words_of(text))
        for lang, words in counts.items():
            if words:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words)), pa.array(words.keys()), pa.array(words.values(), pa.int64())],
                    ["lang", "word", "n"],
                )


def _count_pieces(
    batches: Iterator[pa.RecordBatch], pieces: Pieces, languages: list[str], chances: np.ndarray
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(chances.shape)
    for batch in batches:
        words = batch.to_pandas()
        for column, lang in enumerate(languages):
            own = words[words["lang"] == lang]
            total[:, column] += expected_counts(own["word"].tolist(), own["n"].to_numpy(float), pieces, chances[:, column])
    piece, column = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(column), pa.array(total[piece, column])], ["piece", "lang", "n"])


def learn_languages(
    docs: DataFrame,
    vocabulary: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
) -> LanguageModel:
    """Learn piece probabilities from documents of known language.

    About ``sample_docs`` documents of each language are used, chosen by a
    hash of their id; the rest of the corpus is only counted. Rows without a
    language teach nothing. ``vocabulary`` is a sentencepiece model file (by
    default the 32k piece vocabulary in the folder ``TOKENIZER_DIR``).
    """
    pieces = Pieces(read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null"
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces.names), 0)))
    share = F.coalesce(*(F.when(F.col("lang") == k, F.lit(min(1.0, sample_docs / n))) for k, n in sizes.items()))
    words = settle(
        known.where(hash_share(F.col("id"), share))
        .select("text", "lang")
        .mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .repartition(WORD_PARTS)
    )
    chances = np.full((len(pieces.names), len(languages)), 1 / len(pieces.names))
    for _ in range(ROUNDS):
        found = (
            words.mapInArrow(
                lambda batches, now=chances: _count_pieces(batches, pieces, languages, now), "piece long, lang long, n double"
            )
            .groupBy("piece", "lang")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )  # at most one row for each language and piece of the vocabulary
        chances = np.full(chances.shape, SMOOTHING)
        chances[found["piece"].to_numpy(), found["lang"].to_numpy()] += found["n"].to_numpy()
        chances /= chances.sum(axis=0)
    return LanguageModel(languages, pieces, chances)


def language_of(model: LanguageModel) -> Callable:
    """A column function that predicts the language of whole texts.

    It returns a struct of ``lang_pred`` and ``score``, the probability of
    that language among those learned. Texts that are null or have no letter
    are ``und`` with score 0, and so is every text if nothing was learned.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        width = len(model.languages)
        names = np.array([*model.languages, UNKNOWN], object)
        found = []
        for block in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", BLOCK_BYTES):
            words = [words_of(text) for text in block.column("text").to_pylist()]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            distinct = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()
            scores = model.word_scores(distinct.dictionary.to_pylist())
            filled = np.flatnonzero(sizes) if width else np.zeros(0, np.int64)
            best, score = np.full(len(words), width), np.zeros(len(words))
            if len(filled):
                total = np.add.reduceat(scores[distinct.indices.to_numpy()], (np.cumsum(sizes) - sizes)[filled])
                best[filled] = total.argmax(axis=1)
                score[filled] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            found.append(pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"]))
        return pa.concat_arrays(found)

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row."""
    found = docs.select(F.col(id_col).alias("doc_id"), language_of(model)(text_col).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def keep_known_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """Drop documents in no learned language, or about as likely in several."""
    found = language_of(model)(text_col)
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= min_score))
