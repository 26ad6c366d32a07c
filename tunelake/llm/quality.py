"""A quality classifier: support vectors over naive Bayes features.

A text's features are indicators of its word n-grams and of n-grams over the shapes of its
words (case, symbols, digits, whether the word stood before), hashed to a fixed number of
columns. Each column is scaled by the log ratio of its smoothed shares in the two classes. A
linear model with hinge loss is then fitted by dual coordinate descent, and its margins are
turned into probabilities on rows that the fit did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm import labelled
from tunelake.llm import words as w

BITS = 18

_CLASSES = np.zeros(256, dtype=np.uint8)  # one bit for each kind of character
_CLASSES[65:91] = 1
_CLASSES[97:123] = 2
_CLASSES[128:] = 2
_CLASSES[48:58] = 4
_CLASSES[list(b"#*$%&|<>=@^~_\\/+{}[]")] = 8
_CLASSES[list(b"!?")] = 16


def features(block: w.Block) -> tuple[np.ndarray, np.ndarray]:
    """Columns of every text in the block, and where each text's begin; never none."""
    at = w.spans(block, w.NOT_SPACE)
    h, text = w.hashes(block.data, at.start, at.end), at.text
    n = len(at.first) - 1
    shape = np.zeros(len(h), dtype=np.uint64)
    for bit in (1, 2, 4, 8, 16):
        total = np.append(0, np.cumsum((_CLASSES[block.data] & bit) != 0))
        count = total[at.end] - total[at.start]
        shape |= (np.minimum(count, 2 if bit == 1 else 1) * bit * (1 + (bit == 1) * 31 * (count > 1))).astype(np.uint64)
    order = np.lexsort((h, text))
    same = (h[order][1:] == h[order][:-1]) & (text[order][1:] == text[order][:-1])
    before = np.zeros(len(h), dtype=bool)
    before[order[1:]] = same
    repeat = np.append(False, (h[1:] == h[:-1]) & (text[1:] == text[:-1]))[:len(h)]
    shape = w.mix(shape + np.uint64(256) * repeat.astype(np.uint64) + np.uint64(512))
    seen = w.mix(before.astype(np.uint64) + np.uint64(5000))
    keys, owner = [np.full(n, 1, dtype=np.uint64)], [np.arange(n)]
    for salt, (values, width) in enumerate([(h, 1), (h, 2), (shape, 1), (shape, 2), (shape, 3), (seen, 8)], 2):
        inside = w.in_one_text(at.first, width, len(h))
        keys.append((w.chain(values, width) + np.uint64(salt))[inside])
        owner.append(text[:len(inside)][inside])
    column = w.mix(np.concatenate(keys)) >> np.uint64(64 - BITS)
    both = np.unique((np.concatenate(owner).astype(np.uint64) << np.uint64(BITS)) | column)
    return (both & np.uint64((1 << BITS) - 1)).astype(np.int32), np.searchsorted(both >> np.uint64(BITS), np.arange(n + 1))


@dataclass
class Model:
    weights: np.ndarray
    slope: float
    shift: float

    def margins(self, columns: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[columns], first[:-1]) / np.sqrt(np.diff(first))

    def scores(self, columns: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(columns, first) + self.shift, -30, 30)))


def descend(columns: np.ndarray, first: np.ndarray, y: np.ndarray, scale: np.ndarray, cost: float,
            rounds: int) -> np.ndarray:
    """Weights of the hinge-loss model over unit rows of scaled indicators.

    Each step solves the dual problem exactly in one row's variable, the others held.
    """
    weights, alpha = np.zeros(len(scale)), np.zeros(len(y))
    rows = []
    for i in range(len(y)):
        own = columns[first[i]:first[i + 1]]
        values = scale[own] / np.sqrt(len(own))
        rows.append((own, values, max(float(values @ values), 1e-9)))
    random = np.random.default_rng(0)
    for _ in range(rounds):
        for i in random.permutation(len(y)):
            own, values, norm = rows[i]
            new = min(max(alpha[i] - (y[i] * float(weights[own] @ values) - 1) / norm, 0.0), cost)
            if new != alpha[i]:
                weights[own] += (new - alpha[i]) * y[i] * values
                alpha[i] = new
    return weights * scale


def fit(columns: np.ndarray, first: np.ndarray, label: np.ndarray, cost: float = 1.0, rounds: int = 5) -> Model:
    """Fit on three rows in four and calibrate on the rest. With one class only, scores are constant."""
    share = (label.sum() + 1) / (len(label) + 2)
    if label.min(initial=1) == label.max(initial=0) or len(label) < 8:
        return Model(np.zeros(1 << BITS), 0.0, float(np.log(share / (1 - share))))
    own = np.repeat(np.arange(len(label)), np.diff(first))
    inside = np.arange(len(label)) % 4 != 3
    counts = [np.bincount(columns[(inside & (label == k))[own]], minlength=1 << BITS) + 1.0 for k in (0, 1)]
    scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scale[(counts[0] + counts[1]) == 2] = 0
    rows = np.flatnonzero(inside)
    part = np.append(0, np.cumsum(np.diff(first)[rows]))
    model = Model(descend(columns[inside[own]], part, np.where(label[rows] == 1, 1, -1), scale, cost, rounds), 1.0, 0.0)
    margin, target = model.margins(columns, first)[~inside], label[~inside]
    # Newton steps for the logistic curve through the unseen margins, with a weak pull to slope 1.
    curve = np.array([1.0, 0.0])
    x = np.stack([margin, np.ones(len(margin))], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (p - target) + 1e-2 * (curve - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
        curve = curve - np.clip(step, -2, 2)
    return Model(model.weights, float(max(curve[0], 0.0)), float(curve[1]))


def learn(rows: DataFrame, **options: float) -> Model:
    """Fit on ``text`` and ``label`` rows, which one task reads: pass a bounded sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, sizes, label = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            label.append(batch.column("label").to_numpy(zero_copy_only=False))
            for block in w.blocks(batch.column("text")):
                found, first = features(block)
                columns.append(found)
                sizes.append(np.diff(first))
        # Spark delivers shuffled rows in any order; a fixed one makes the fit repeatable.
        model = fit(np.concatenate(columns), np.append(0, np.cumsum(np.concatenate(sizes))), np.concatenate(label),
                    **options)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.astype("<f8").tobytes()], "slope": [model.slope],
                                          "shift": [model.shift]})

    found = (rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
             .mapInArrow(run, "weights binary, slope double, shift double").first())
    if found is None:  # no row, so no task ran
        return fit(np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64), **options)
    return Model(np.frombuffer(found.weights, "<f8"), found.slope, found.shift)


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score``, the probability of label 1, of every row; a null text counts as empty."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(block.lo, block.hi - block.lo),
                                                  pa.array(shared.value.scores(*features(block)))], ["id", "score"])

    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def classify(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 10_000,
             threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    Learns from at most ``max_rows`` labelled documents outside the held-out fold. With no
    labels at all, every score is 0.5.
    """
    model = learn(labelled.sample(documents, labels, label, max_rows))
    return score(documents, model).select(
        "doc_id", labelled.fold("doc_id", 5).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
