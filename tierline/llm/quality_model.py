"""A quality classifier: a linear support vector machine on Naive Bayes features.

Every word is reduced to its shape: case, closing punctuation, kind of
characters, and whether it repeats an earlier neighbour. Very long words, such as
encoded data or a script without spaces, count as a row of short parts. The features of a text
are its distinct n-grams of shapes, so the model judges how a text is written and
not what it is about. Each n-gram indicator is scaled by the log of the ratio of
its shares in good and bad texts; on these a linear model is fitted with hinge
loss by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.labelled import SAMPLE_DOCUMENTS, held_out, training_sample
from tierline.llm.tables import read_table

SLOTS = 1 << 20  # n-grams are hashed into so many features
ORDERS = (1, 2, 3, 4)
KEEP_FROM = 0.3  # score from which a document counts as good
KNOWN_WORDS = 500_000  # shapes remembered per Python worker before they are emptied
LONGEST_WORD = 48  # characters; longer words are cut into parts
PART = 8  # characters of such a part
_SHAPE = re.compile(r"([a-z]+)|([A-Z]+)|(\d+)|([^\W\d_])|(.)", re.S)
_shapes: dict[str, int] = {}


def _shape(word: str) -> int:
    """A small number for the look of a word: runs of capitals, letters, digits and single symbols."""
    runs = []
    for m in _SHAPE.finditer(word):
        kind = m.lastindex
        mark = "aA0"[kind - 1] if kind < 4 else m[0] if kind == 5 else "a" if m[0].islower() else "A"
        if not runs or runs[-1] != mark or kind == 5:
            runs.append(mark)
    value = 17
    for mark in runs:
        value = (value * 1_000_003 ^ ord(mark)) & 0x3FFFFFFF
    if len(_shapes) >= KNOWN_WORDS:
        _shapes.clear()
    _shapes[word] = value
    return value


def shape_ngrams(text: str) -> np.ndarray:
    """The distinct features of a text, as sorted slots; an empty text has none."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int64)
    if len(max(words, key=len)) > LONGEST_WORD:
        words = [part for w in words for part in (
            [w] if len(w) <= LONGEST_WORD else [w[i : i + PART] for i in range(0, len(w), PART)])]
    known = _shapes.get
    shapes = np.array([known(w) or _shape(w) for w in words], np.uint64)
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    shapes[1:] += (ids[1:] == ids[:-1]) * np.uint64(1 << 31)
    grams, found = np.zeros(len(shapes), np.uint64), []
    for order in range(1, max(ORDERS) + 1):
        grams = grams[: len(shapes) - order + 1] * np.uint64(0x9E3779B97F4A7C15) + shapes[order - 1 :]
        if order in ORDERS:
            mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((mixed >> np.uint64(44)).astype(np.int64) % SLOTS)
    return np.unique(np.concatenate(found))


@dataclass(frozen=True)
class QualityModel:
    """Weights per slot, a bias, and the scale that turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    scale: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / np.sqrt(max(len(features), 1)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.scale * margin + self.shift, -30, 30))))


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, slots: int,
              cost: float = 1.0, passes: int = 20, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear hinge-loss model by dual coordinate descent."""
    weights, bias, dual = np.zeros(slots), 0.0, np.zeros(len(rows))
    norms = [float(v @ v) + 1 for v in values]
    share = {s: len(signs) / (2 * max((signs == s).sum(), 1)) for s in (-1, 1)}  # both classes weigh the same
    order = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0), cost * share[int(signs[i])])
            if step := new - dual[i]:
                dual[i] = new
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def fit(features: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on the distinct features of each text. With one class only, every score is near that class."""
    good = np.asarray(labels) == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(SLOTS, np.float32), 0.0, 0.0, 4.0 if good.all() else -4.0)
    counts = np.ones((2, SLOTS))
    for slots, y in zip(features, good, strict=True):
        counts[int(y), slots] += 1
    shares = counts / (np.array([[(~good).sum()], [good.sum()]]) + 2)
    ratio = np.log(shares[1] / shares[0])
    values = [ratio[x] / np.sqrt(max(len(x), 1)) for x in features]
    signs = np.where(good, 1, -1)
    weights, bias = fit_hinge(features, values, signs, SLOTS)
    margins = np.array([weights[x] @ v + bias for x, v in zip(features, values, strict=True)])
    # A logistic curve over the margins, by Newton steps with a little damping.
    a, b = 1.0, 0.0
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        x = np.stack([margins, np.ones(len(margins))])
        a, b = np.array([a, b]) + np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2), x @ (aim - p))
    return QualityModel((weights * ratio).astype(np.float32), float(bias), float(a), float(b))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit a model on a sample of at most ``documents`` labelled texts, each one read whole.

    Tasks turn the texts into feature slots, so the driver holds ``SLOTS`` numbers per text at most.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [shape_ngrams(t).tolist() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots, pa.list_(pa.int32())), batch.column("label")], ["slots", "label"])

    sample = training_sample(docs, labels, label, documents).mapInArrow(features, "slots array<int>, label int").toArrow()
    unique = {}
    for slots, y in zip(sample["slots"], sample["label"].to_pylist(), strict=True):
        row = slots.values.to_numpy()
        unique[row.tobytes(), y] = row  # copies of a text count once
    rows = sorted(unique)
    return fit([unique[k] for k in rows], np.array([y for _, y in rows]))


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every row. Null and empty texts get the model's score without features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = shared.value
        return pa.array([own.score(shape_ngrams(t.as_py() or "")) for t in texts], pa.float64())

    return docs.withColumn("score", score(docs[text]))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, source_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
