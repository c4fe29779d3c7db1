"""Document quality by a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Every path from a
root to a node is a rule, a conjunction of bounds on statistics. A logistic
regression with a lasso penalty then weighs the rules and drops most of them.
The rest compile into one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shoplens.llm.tables import hash_share, settle
from shoplens.llm.words import distinct_hashes, text_blocks, word_hashes

#: Labelled documents that a model learns from, at most.
SAMPLE_DOCS = 12_000
TREES, DEPTH, LASSO = 20, 3, 0.002

STATISTICS = (
    "log_bytes", "bytes_per_word", "upper_share", "digit_share", "symbol_share",
    "stop_share", "exclamation_share", "lines_per_word", "distinct_share", "repeated_share",
)

_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?'\"()-",
    "exclamation": b"!",
    "line": b"\n",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a text without words has zeros."""
    texts = texts.cast(pa.large_string()).fill_null("")
    words, bounds = word_hashes(texts)
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    def count(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(total[at])

    of = {}
    for kind, members in _KINDS.items():
        table = np.zeros(256, bool)
        table[list(members)] = True
        of[kind] = count(table[data], offsets)
    size, n_words = np.diff(offsets), np.diff(bounds)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[bounds[:-1][n_words > 0]] = False
    _, distinct = distinct_hashes(words, bounds)
    per_word, per_byte = np.maximum(n_words, 1), np.maximum(size, 1)
    rows = np.column_stack([
        np.log1p(size),
        size / per_word,
        of["upper"] / np.maximum(of["upper"] + of["lower"], 1),
        of["digit"] / per_byte,
        of["symbol"] / per_byte,
        of["stop"] / per_byte,
        of["exclamation"] / per_byte,
        of["line"] / per_word,
        np.diff(distinct) / per_word,
        count(same, bounds) / per_word,
    ])
    rows[n_words == 0] = 0
    return rows


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The statistics of a text column as an array."""
    for texts in parts:
        rows = [text_statistics(b.column(0)) for b in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        values = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))
        width = len(STATISTICS)
        yield pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) * width + 1, width, dtype=np.int32)), pa.array(values.ravel()))


@dataclass(frozen=True)
class Rule:
    """True where each named statistic lies above ``low`` and up to ``high``."""

    bounds: tuple[tuple[int, float, float], ...]

    def holds(self, stats: np.ndarray) -> np.ndarray:
        """Whether the rule is true for each row of statistics."""
        columns = [(stats[:, k] > low) & (stats[:, k] <= high) for k, low, high in self.bounds]
        return np.logical_and.reduce(columns)

    def column(self, stats: Column) -> Column:
        out = F.lit(True)
        for k, low, high in self.bounds:
            if low > -math.inf:
                out &= stats[k] > low
            if high < math.inf:
                out &= stats[k] <= high
        return out

    def __str__(self) -> str:
        return " and ".join(f"{low:.4g} < {STATISTICS[k]} <= {high:.4g}" for k, low, high in self.bounds)


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules; ``score`` turns statistics into a probability."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, stats: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(rule.column(stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(node, path: dict[int, tuple[float, float]] | None = None) -> Iterator[Rule]:
    """The rules of all nodes below the root of a fitted tree."""
    path = path or {}
    if path:
        yield Rule(tuple((k, *path[k]) for k in sorted(path)))
    if node.subtreeDepth() > 0:
        k, at = node.split().featureIndex(), node.split().threshold()
        low, high = path.get(k, (-math.inf, math.inf))
        yield from tree_rules(node.leftChild(), path | {k: (low, min(high, at))})
        yield from tree_rules(node.rightChild(), path | {k: (max(low, at), high)})


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 2000) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with a lasso penalty.

    Minimises the mean log loss plus ``penalty`` times the sum of absolute
    weights, by proximal gradient steps with momentum.
    """
    x = np.column_stack([np.ones(len(x)), x])
    step = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    momentum = 1.0
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(x)
        new = ahead - step * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        if np.abs(new - weights).max() < 1e-7:
            break
        next_momentum = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / next_momentum * (new - weights)
        weights, momentum = new, next_momentum
    return float(weights[0]), weights[1:]


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_docs: int = SAMPLE_DOCS,
) -> QualityModel:
    """Fit a rule ensemble to documents labelled 0 or 1.

    At most ``sample_docs`` labelled documents are used, chosen by a hash of
    their id. Null labels are ignored. With one kind of label only (or none),
    the model gives every text the same score.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    size = known.count()
    chosen = known.where(hash_share(F.col("id"), 0.95 * sample_docs / size if size > 0.95 * sample_docs else 1.0))
    chosen = F.broadcast(chosen.dropDuplicates(["id"]).limit(sample_docs))  # bounded by sample_docs
    rows = settle(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(chosen, "id")
        .select("id", "label", "text")
        .select("label", statistics("text").alias("stats"))
        .repartition(4)  # moves only the statistics; all tasks search the documents
    )
    share = rows.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return QualityModel({None: 0.0, 0.0: -5.0, 1.0: 5.0}[share], ())
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="x", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7
    ).fit(rows.select("label", array_to_vector("stats").alias("x")))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree._java_obj.rootNode())))
    if not rules:
        return QualityModel(math.log(share / (1 - share)), ())
    sample = rows.toArrow()  # at most sample_docs rows of statistics
    stats = np.array(sample.column("stats").to_pylist())
    held = np.column_stack([rule.holds(stats) for rule in rules]).astype(float)
    intercept, weights = lasso_logistic(held, sample.column("label").to_numpy(), LASSO)
    return QualityModel(intercept, tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w))


def score_quality(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1, higher is better) for every
    row; null and empty texts are scored by their zero statistics."""
    stats = docs.select(F.col(id_col).alias("doc_id"), statistics(text_col).alias("stats"))
    return stats.select("doc_id", model.score(F.col("stats")).alias("score"))


def keep_good(docs: DataFrame, model: QualityModel, *, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """Drop documents that score below ``min_score``."""
    return docs.where(model.score(statistics(text_col)) >= min_score)
