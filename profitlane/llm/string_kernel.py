"""Language identification with string kernels.

Two texts are as similar as the character n-grams they share: the blended-spectrum
presence kernel counts the distinct n-grams of one to three letters that both hold,
scaled by the number each has. A ridge regression per language (one versus the rest)
works in the space that a fixed number of landmark texts spans (Nyström). Because the
kernel against the landmarks is linear in the n-gram presence, landmarks and regression
fold into one matrix, and a batch of texts is scored by one matrix product.

Texts are scored in blocks, so a very long text needs no more memory than a short one,
and its score is the mean over all of its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import in_slices, map_batches

BLOCK_CHARS = 2048
#: Hashed n-gram features of a block.
WIDTH = 4096
UNKNOWN = "und"
_SPACE = 32


def _codes(text: str) -> np.ndarray:
    """Lower-case code points, with everything but letters and marks as a space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    low = points < 128
    return np.where(low & ((points < 97) | (points > 122)), np.uint32(_SPACE), points)


def _presence(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For up to 256 blocks at a time: the text of each, its length and its n-gram presence."""
    held: list[tuple[int, np.ndarray]] = []

    def table() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(codes) for _, codes in held])
        gap = np.full(2, _SPACE, np.uint32)
        line = np.concatenate([x for _, codes in held for x in (codes, gap)])
        starts = np.concatenate([np.r_[np.ones(n, bool), False, False] for n in lengths])
        row = np.repeat(np.arange(len(held)) * WIDTH, lengths + 2)
        seen = np.zeros(len(held) * WIDTH, np.uint8)
        gram = np.zeros(len(line), np.uint32)
        for order in range(3):
            later = np.concatenate([line[order:], np.full(order, _SPACE, np.uint32)])
            gram = (gram + later + np.uint32(1)) * np.uint32(0x9E3779B1)
            gram ^= gram >> np.uint32(15)
            slot = (gram * np.uint32(0x85EBCA77)) >> np.uint32(20)
            seen[(row + slot)[starts]] = 1
        return np.array([at for at, _ in held]), lengths, seen.reshape(-1, WIDTH)

    for at, text in enumerate(texts):
        for begin in range(0, len(text), BLOCK_CHARS):
            held.append((at, _codes(text[begin:begin + BLOCK_CHARS])))
            if len(held) == 256:
                yield table()
                held = []
    if held:
        yield table()


@dataclass
class LanguageModel:
    """``weights``: one column per language, over n-gram presence."""

    languages: list[str]
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Mean regression value of each text and language, weighted by block length."""
        total, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for at, lengths, seen in _presence(texts):
            values = seen.astype(np.float32) @ self.weights / np.sqrt(np.maximum(seen.sum(1), 1))[:, None]
            np.add.at(total, at, values * lengths[:, None])
            np.add.at(size, at, lengths)
        return total / np.maximum(size, 1)[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; without a letter: unknown, 0."""
        known = [at for at, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if known and self.languages:
            values = self.score([texts[at] for at in known])
            for at, best, value in zip(known, values.argmax(1), values.max(1), strict=True):
                names[at], scores[at] = self.languages[best], float(np.clip((value + 1) / 2, 0, 1))
        return names, scores


def _sample_block(rows: DataFrame) -> DataFrame:
    """Language and packed n-gram presence of one long and one short stretch of each text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, packed = [], []
            for lang, text, pick in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                begin = pick % max(1, len(text) - BLOCK_CHARS + 1)
                for stretch in (text[begin:begin + BLOCK_CHARS], text[begin:begin + 30 + pick % 200]):
                    for _, _, seen in _presence([stretch]):
                        names.append(lang)
                        packed.append(np.packbits(seen[0]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(packed, pa.binary())], names=["lang", "seen"])

    return map_batches(rows.select("lang", "text", "pick"), work, "lang string, seen binary")


def train_language_model(labelled: DataFrame, key: Column, rows_per_language: int = 500,
                         landmarks: int = 384, ridge: float = 1e-3) -> LanguageModel:
    """Fit on ``labelled`` (text, lang), rows without either left out.

    The fit sees a bounded sample: about ``rows_per_language`` texts of each language,
    drawn by the hash of ``key``, and one stretch from anywhere in each. Only the n-gram
    presence of the stretches reaches the driver. Without labelled rows the model knows
    no language and calls every text unknown.
    """
    rows = labelled.where("lang is not null and text is not null and text != ''")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32))
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / counts[lang]))])
    draw = F.pmod(F.xxhash64(key.cast("string")), F.lit(1_000_003))
    picked = rows.withColumn("pick", draw).where(F.col("pick") / 1_000_003 < share[F.col("lang")])
    sample = sorted((r["lang"], bytes(r["seen"])) for r in _sample_block(picked).collect())
    seen = np.array([np.unpackbits(np.frombuffer(x, np.uint8)) for _, x in sample], np.float32)
    truth = np.array([[1.0 if lang == name else -1.0 for name in languages] for lang, _ in sample])
    unit = seen / np.sqrt(np.maximum(seen.sum(1), 1))[:, None]
    marks = unit[np.random.default_rng(7).permutation(len(unit))[:landmarks]]
    between, to_marks = marks @ marks.T, unit @ marks.T
    system = to_marks.T @ to_marks + ridge * len(unit) * (between + 1e-4 * np.eye(len(marks)))
    weights = np.linalg.solve(system.astype(float), to_marks.T @ truth)
    return LanguageModel(languages, (marks.T @ weights).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    A text that is missing or has no letter is ``und`` with score 0. All rows and
    columns stay; columns already named like the two new ones are replaced.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*rest, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 500):
            names, scores = shared.value.predict(batch.column(rest.index("text")).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*rest, "lang_pred", "score"])

    return map_batches(docs.select(*rest), work, schema)
