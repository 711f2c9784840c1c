"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up what single terms say. The factorization machine also learns a
short vector per term, and the product of two vectors weighs the pair: an insult next to
a group's name counts more than both alone. Terms are the distinct words of the whole
text and their beginnings, so inflected forms of a stem share what was learned.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as terms.
STEMS = (4, 5, 6)
REMEMBERED = 500_000


def terms(word: str) -> list[int]:
    """32-bit hashes of a word and of its beginnings."""
    return [zlib.crc32(word.encode()), *[zlib.crc32(b"^" + word[:n].encode()) for n in STEMS if len(word) >= n]]


@dataclass
class ToxicityModel:
    """``slots`` gives the row of each known term in ``weights`` and ``factors``."""

    slots: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the label for each text."""
        known: dict[str, list[int]] = {}
        values = np.full(len(texts), self.bias)
        for at, text in enumerate(texts):
            found = set()
            for word in set(WORD.findall((text or "").lower())):
                rows = known.get(word)
                if rows is None:
                    if len(known) > REMEMBERED:
                        known.clear()
                    rows = known[word] = [self.slots[t] for t in terms(word) if t in self.slots]
                if rows:
                    found.update(rows)
            if found:
                rows = sorted(found)
                vectors = self.factors[rows]
                values[at] += self.weights[rows].sum() + 0.5 * ((vectors.sum(0) ** 2).sum() - (vectors**2).sum())
        return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


def _fit(present: np.ndarray, truth: np.ndarray, rank: int, steps: int = 300, decay: float = 3e-3) -> tuple[float, np.ndarray, np.ndarray]:
    """Logistic loss by full-batch Adam over a dense presence matrix."""
    start = np.random.default_rng(3).normal(0, 0.02, (present.shape[1], rank))
    values = [np.zeros(1), np.zeros(present.shape[1]), start]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        bias, weights, factors = values
        summed = present @ factors
        margin = bias + present @ weights + 0.5 * ((summed**2).sum(1) - present @ (factors**2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - truth) / len(truth)
        pull = present.T @ (error[:, None] * summed) - (present.T @ error)[:, None] * factors
        for at, slope in enumerate((np.array([error.sum()]), present.T @ error + decay * weights / 10, pull + decay * factors)):
            first[at] = 0.9 * first[at] + 0.1 * slope
            second[at] = 0.999 * second[at] + 0.001 * slope**2
            values[at] = values[at] - 0.05 * (first[at] / (1 - 0.9**step)) / (np.sqrt(second[at] / (1 - 0.999**step)) + 1e-8)
    return float(values[0][0]), values[1], values[2]


def _constant(margin: float, rank: int) -> ToxicityModel:
    """A model that knows no term."""
    return ToxicityModel({}, margin, np.zeros(0), np.zeros((0, rank)))


def _terms_of_pairs(held: list[np.ndarray], truth: np.ndarray, names: np.ndarray, count: np.ndarray, most: int, tried: int = 2000) -> np.ndarray:
    """Terms that tell the classes apart in pairs, whatever they say alone; at most ``most``.

    Among the ``tried`` most frequent terms, all pairs are compared. One counts if its rates
    differ more than the best of as many pairs would by chance.
    """
    some = np.sort(np.argsort(-count, kind="stable")[:tried])
    some = some[count[some] >= 3]
    present = np.zeros((len(held), len(some)), np.float32)
    for row, found in zip(present, held, strict=True):
        row[np.isin(names[some], found, assume_unique=True)] = 1
    n1, n0 = truth.sum(), (1 - truth).sum()
    both1, both0 = (present[truth == of].T @ present[truth == of] for of in (1, 0))
    rate = (both1 + both0) / (n1 + n0)
    distance = np.abs(both1 / n1 - both0 / n0) / np.sqrt(rate * (1 - rate) * (1 / n1 + 1 / n0) + 1e-9)
    distance[(both1 + both0 < 5) | np.tri(len(some), dtype=bool)] = 0
    one, two = np.nonzero(distance > 1 + np.sqrt(2 * np.log(max(2, distance.size / 2))))
    order = np.argsort(-distance[one, two], kind="stable")
    terms = np.stack([one[order], two[order]], 1).ravel()
    first = np.sort(np.unique(terms, return_index=True)[1])[:most]
    return some[terms[first]]


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000, features: int = 1000, rank: int = 8) -> ToxicityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) marks.

    The fit sees a bounded sample, about ``rows_per_class`` documents of each class drawn
    by the hash of doc_id; only their term hashes reach the driver. The ``features`` terms
    whose rates differ most between the classes take part, a quarter of them at most because
    of what they say in pairs. Rows without label or text are left out; with one class only,
    every text gets that class's rate, and without any labelled text the rate of the labels.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return _constant(10.0 if 1 in counts else -10.0, rank)
    share = F.when(F.col("toxic") == 1, rows_per_class / counts[1]).otherwise(rows_per_class / counts[0])
    picked = marked.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_003)) / 1_000_003 < share)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.unique(np.array([t for w in set(WORD.findall((text or "").lower())) for t in terms(w)], np.uint32)).tobytes()
                      for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["toxic", "terms"])

    # The picked ids are bounded by the size of the sample, so they go to every executor.
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    sample = sorted((r["toxic"], bytes(r["terms"])) for r in map_batches(texts, work, "toxic int, terms binary").collect())
    truth = np.array([toxic for toxic, _ in sample], float)
    if len(set(truth)) < 2:
        return _constant(float(np.log(counts[1] / counts[0])), rank)
    held = [np.frombuffer(x, np.uint32) for _, x in sample]
    every = np.concatenate(held)
    names, at = np.unique(every, return_inverse=True)
    owner = np.repeat(truth, [len(x) for x in held])
    n1, n0 = max(1.0, truth.sum()), max(1.0, (1 - truth).sum())
    in1, in0 = np.bincount(at, owner), np.bincount(at, 1 - owner)
    rate = (in1 + in0) / (n1 + n0)
    distance = np.abs(in1 / n1 - in0 / n0) / np.sqrt(rate * (1 - rate) * (1 / n1 + 1 / n0) + 1e-9)
    distance[in1 + in0 < 3] = 0
    pairs = _terms_of_pairs(held, truth, names, np.where(rate < 0.9, in1 + in0, 0), features // 4)
    alone = np.argsort(-distance, kind="stable")
    chosen = np.sort(np.concatenate([pairs, alone[~np.isin(alone, pairs)][:features - len(pairs)]]))
    column = np.full(len(names), -1)
    column[chosen] = np.arange(len(chosen))
    row, col = np.repeat(np.arange(len(held)), [len(x) for x in held]), column[at]
    present = np.zeros((len(held), len(chosen)))
    present[row[col >= 0], col[col >= 0]] = 1
    bias, weights, factors = _fit(present, truth, rank)
    bias += np.log(counts[1] / counts[0]) - np.log(n1 / n0)  # the sample holds the classes in other proportions
    return ToxicityModel({int(names[c]): k for k, c in enumerate(chosen)}, bias, weights, factors)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every whole text.

    A missing or empty text gets the score of a text without known terms. All rows and
    columns stay; columns already named like the two new ones are replaced.
    """
    rest = [c for c in docs.columns if c not in ("score", "predicted")]
    schema = docs.select(*rest, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(batch.column(rest.index("text")).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=[*rest, "score", "predicted"])

    return map_batches(docs.select(*rest), work, schema)
