"""Token counts per section, from one encoding of the whole document.

Encoding sections one by one gives other tokens than training will see. Here the whole
text is encoded once, and the character spans of its tokens are joined with the spans of
its sections. A token that crosses a border belongs to the section that holds its first
character, or its last one, as the caller chooses; so the counts add up to the document's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import model_of
from .tables import map_batches


def section_tokens(sizes: np.ndarray, text: str, borders: list[int], rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section and those of them that cross its end or start.

    ``sizes`` are the tokens' bytes in order, ``borders`` the character offsets at which
    sections start, 0 first. A character spelled by several tokens starts with the first.
    """
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    ends = np.cumsum(sizes)
    first, last = character[ends - sizes], character[ends - 1]
    from_, to = (np.searchsorted(borders, x, "right") - 1 for x in (first, last))
    owner = from_ if rule == "first" else to
    return np.bincount(owner, minlength=len(borders)), np.bincount(owner[from_ != to], minlength=len(borders))


def count_section_tokens(docs: DataFrame, model_json: str, border: str = r"\n+", rule: str = "first") -> DataFrame:
    """One row per section of each text: doc_id, section, start, n_chars, n_tokens, n_crossing.

    Sections end after each match of the pattern ``border``. ``rule`` (first or last) names
    the character that decides where a token crossing a border counts; ``n_crossing`` says
    how many such tokens the section got. A missing or empty text is one empty section.
    Only doc_id, which may be missing or repeat, and text are read.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"rule must be first or last, not {rule!r}")
    shared = docs.sparkSession.sparkContext.broadcast(model_json)
    names = ["section", "start", "n_chars", "n_tokens", "n_crossing"]
    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(name, T.LongType()) for name in names]])
    after = re.compile(border)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of(shared.value)
        for batch in batches:
            owner, parts = [], []
            for at, text in enumerate(batch.column(1).to_pylist()):
                text = text or ""
                starts = [0, *[m.end() for m in after.finditer(text) if 0 < m.end() < len(text)]]
                starts = sorted(set(starts))
                counts = np.zeros((2, len(starts)), int)
                for ids, offset, piece in _windows(model, text):
                    inside = [s for s in starts if offset < s < offset + len(piece)] if len(starts) > 1 else []
                    base = int(np.searchsorted(starts, offset, "right")) - 1
                    found = section_tokens(model.sizes[ids], piece, [0, *[s - offset for s in inside]], rule)
                    counts[:, base:base + len(inside) + 1] += found
                owner += [at] * len(starts)
                parts.append(np.stack([np.arange(len(starts)), starts, np.diff([*starts, len(text)]), *counts]))
            table = np.concatenate([*parts, np.zeros((5, 0), int)], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int32())), *map(pa.array, table)], names=["doc_id", *names])

    return map_batches(docs.select("doc_id", F.col("text").cast("string")), work, schema)


def _windows(model, text: str) -> Iterator[tuple[np.ndarray, int, str]]:
    """Ids of each window of a text, with the window's offset and characters."""
    offset = 0
    for packed, size in model.windows(text):
        yield np.frombuffer(packed, "<u4"), offset, text[offset:offset + size]
        offset += size
