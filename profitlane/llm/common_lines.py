"""Removal of lines that many documents share, such as menus, notices and footers.

The distinct lines that enough documents hold are indexed by a minimal perfect hash: a bit
array that gives each of them a place of its own in two plain arrays, one with a
fingerprint (the line's 64-bit hash) and one with its number of documents. A line costs
about 13 bytes there, whatever its length, so documents look their lines up in the arrays
where they are, and no line is ever joined or shuffled with its document.

The index is built in shards of about equal size. Documents meet a bounded group of
shards at a time; nearly always one group holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_slices, map_batches, stored

#: Lines of one shard, about.
SHARD_LINES = 1 << 16
#: Lines whose arrays the executors hold at once.
HELD_LINES = 1 << 22


def line_hashes(text: bytes) -> list[int]:
    """64-bit hash of each line without white space at its ends, A-Z as a-z; 0 for a blank one."""
    return [(xxhash.xxh3_64_intdigest(line) or 1) if line else 0 for line in (x.strip().lower() for x in text.split(b"\n"))]


def _spread(hashes: np.ndarray, level: int) -> np.ndarray:
    x = (hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def perfect_hash(hashes: np.ndarray) -> tuple[list[int], bytes, np.ndarray]:
    """Bits that give each of the distinct ``hashes`` its own place.

    A hash that is alone in its slot of the first level sets that bit; the others go on to
    the next level. Returns the size of every level, the bits, and the order of the hashes.
    """
    sizes, bits, order, left = [], [], [], np.arange(len(hashes))
    while len(left):
        sizes.append(-(-2 * len(left) // 64) * 64)
        slot = (_spread(hashes[left], len(sizes) - 1) % np.uint64(sizes[-1])).astype(np.int64)
        alone = np.bincount(slot, minlength=sizes[-1]) == 1
        placed = np.flatnonzero(alone[slot])
        order.append(left[placed[np.argsort(slot[placed])]])
        bits.append(alone)
        left = left[~alone[slot]]
    return sizes, np.packbits(np.concatenate(bits), bitorder="little").tobytes(), np.concatenate(order)


@dataclass
class LineIndex:
    """Some shards, side by side: ``sizes`` and ``starts`` of each shard's levels in ``bits``."""

    shards: int
    rows: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray
    prints: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, shards: int, parts: list) -> LineIndex:
        """An index over ``parts`` (shard, sizes, bits, prints, counts) of ``shards`` in all."""
        depth = max(len(p["sizes"]) for p in parts)
        sizes = np.array([[*p["sizes"], *[0] * (depth - len(p["sizes"]))] for p in parts], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).reshape(sizes.shape)
        rows = np.full(shards, -1)
        rows[[p["shard"] for p in parts]] = np.arange(len(parts))
        joined = lambda name, kind: np.frombuffer(b"".join(bytes(p[name]) for p in parts), kind)
        bits = joined("bits", "<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]])
        return cls(shards, rows, sizes, starts, bits, ranks, joined("prints", "<u8"), joined("counts", "<u4"))

    @staticmethod
    def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
        return ((hashes >> np.uint64(1)) % np.uint64(shards)).astype(np.int64)

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Documents that hold each line; 0 for lines that are not in these shards."""
        found, row = np.zeros(len(hashes), np.int64), self.rows[self.shard_of(hashes, self.shards)]
        left = np.flatnonzero((row >= 0) & (hashes != 0))
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[row[left], level] > 0]
            slot = self.starts[row[left], level] + (_spread(hashes[left], level) % self.sizes[row[left], level].astype(np.uint64)).astype(np.int64)
            word, bit = self.bits[slot >> 6], (slot & 63).astype(np.uint64)
            set_ = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word[set_] & ((np.uint64(1) << bit[set_]) - np.uint64(1)))
            at, place = left[set_], self.ranks[slot[set_] >> 6] + below
            found[at] = np.where(self.prints[place] == hashes[at], self.counts[place], 0)
            left = left[~set_]
        return found


def count_documents(docs: DataFrame) -> DataFrame:
    """(line, n) for each distinct line that isn't blank: its hash, and the documents that hold it."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2000):
            held = [x for text in batch.column(0).to_pylist() if text for x in set(line_hashes(text))]
            lines, n = np.unique(np.array(held, np.uint64), return_counts=True)
            some = lines != 0
            yield pa.RecordBatch.from_arrays([pa.array(lines[some].view(np.int64)), pa.array(n[some])], names=["line", "n"])

    return map_batches(docs.select(F.col("text").cast("binary")), work, "line long, n long").groupBy("line").agg(F.sum("n").alias("n"))


def build_line_index(docs: DataFrame, min_docs: int = 10) -> tuple[int, DataFrame]:
    """The shards of the index over all lines that at least ``min_docs`` documents hold, and their number."""
    lines = stored(count_documents(docs).where(F.col("n") >= min_docs), "common-lines")
    shards = -(-lines.count() // SHARD_LINES)
    if not shards:
        return 0, lines
    shard = (F.shiftrightunsigned("line", 1) % shards).cast("int")  # the same as in LineIndex.shard_of
    rows = lines.groupBy(shard.alias("shard")).agg(F.collect_list("line").alias("lines"), F.collect_list("n").alias("n"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            hashes, n = (batch.column(c).flatten().to_numpy() for c in (1, 2))
            sizes, bits, order = perfect_hash(hashes.view(np.uint64))
            made = [[sizes], [bits], [hashes[order].tobytes()], [np.minimum(n[order], 2**32 - 1).astype("<u4").tobytes()]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, made)], names=["shard", "sizes", "bits", "prints", "counts"])

    return shards, stored(map_batches(rows, work, "shard int, sizes array<long>, bits binary, prints binary, counts binary"), "line-index")


def drop_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, with n_lines and n_dropped.

    Lines end at a line feed. They are compared without white space at their ends and with
    A-Z as a-z; blank lines stay. A line goes from every document, the first one included,
    and a document that loses all lines keeps an empty text. A missing text stays missing and
    counts as one line. Each row is a document, also if its doc_id is missing or repeated.
    All rows and columns stay; columns already named like the two new ones are replaced.
    """
    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    n_lines = F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(1)).cast("long")
    shards, index = build_line_index(docs, min_docs)
    kept = docs.select(*rest, F.when(F.isnull("text"), 1).otherwise(n_lines).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    group = HELD_LINES // SHARD_LINES
    for first in range(0, shards, group):
        kept = _without_lines(kept, LineIndex.of(shards, index.where(F.col("shard").between(first, first + group - 1)).collect()), min_docs)
        kept = stored(kept, "kept-lines") if first + group < shards else kept
    return kept


def _without_lines(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = docs.columns
    text, dropped = names.index("text"), names.index("n_dropped")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 500):
            texts, gone = batch.column(text).to_pylist(), batch.column(dropped).to_pylist()
            hashes = [line_hashes(x or b"") for x in texts]
            common = shared.value.count(np.array([h for x in hashes for h in x], np.uint64)) >= min_docs
            ends = np.cumsum([len(x) for x in hashes])
            for at in np.unique(np.searchsorted(ends, np.flatnonzero(common), "right")):
                here = common[ends[at] - len(hashes[at]):ends[at]]
                texts[at] = b"\n".join(line for line, drop in zip(texts[at].split(b"\n"), here, strict=True) if not drop)
                gone[at] += int(here.sum())
            columns = list(batch.columns)
            columns[text], columns[dropped] = pa.array(texts, pa.binary()), pa.array(gone, pa.int64())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    raw = docs.withColumn("text", F.col("text").cast("binary"))
    return map_batches(raw, work, raw.schema).withColumn("text", F.col("text").cast("string"))
