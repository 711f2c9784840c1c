"""Dropping of common lines against a plain version, and the index on its own."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from profitlane.llm import common_lines

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(texts, least):
    """Kept text and number of dropped lines of each text."""
    lines = [(text or "").split("\n") for text in texts]
    held = Counter(k for of in lines for k in {key(line) for line in of})
    kept = [[line for line in of if not key(line) or held[key(line)] < least] for of in lines]
    return [(None if text is None else "\n".join(k), len(of), len(of) - len(k)) for text, of, k in zip(texts, lines, kept, strict=True)]


@pytest.mark.parametrize("shard", [common_lines.SHARD_LINES, 4])
def test_common_lines_go_from_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(common_lines, "SHARD_LINES", shard)
    monkeypatch.setattr(common_lines, "HELD_LINES", 2 * shard)
    draw = random.Random(1)
    pool = ["Menu", " menu\t", "MENU\r", "É", "é", "", "  ", " ", "a b", "a  b", *[f"line {k}" for k in range(60)]]
    texts = [None, "", "\n", "menu", "menu\nmenu\n", "x" * 300_000 + "\nmenu"] + ["\n".join(draw.choices(pool, k=draw.randint(1, 12))) for _ in range(300)]
    docs = spark.createDataFrame([(i if i % 9 else None, text, "old", i) for i, text in enumerate(texts)], "doc_id long, text string, n_lines string, line int")
    for least in (2, 10, 60, 10_000):
        got = {r["line"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in common_lines.drop_common_lines(docs, least).collect()}
        assert got == dict(enumerate(plain(texts, least)))
    assert common_lines.drop_common_lines(docs.limit(0)).count() == 0


def test_every_hash_has_its_own_place():
    draw = np.random.default_rng(2)
    hashes = np.unique(draw.integers(1, 2**64, 50_000, np.uint64))
    parts = []
    for shard in range(3):
        of = hashes[common_lines.LineIndex.shard_of(hashes, 3) == shard]
        sizes, bits, order = common_lines.perfect_hash(of)
        assert sorted(order) == list(range(len(of))) and len(bits) * 8 < 4.5 * len(of)
        parts.append({"shard": shard, "sizes": sizes, "bits": bits, "prints": of[order].tobytes(), "counts": (of[order] % np.uint64(1000)).astype("<u4").tobytes()})
    index = common_lines.LineIndex.of(3, parts)
    assert (index.count(hashes) == hashes % np.uint64(1000)).all()
    assert not index.count(draw.integers(1, 2**64, 50_000, np.uint64)).any()
