"""Near-duplicate texts by MinHash with sequential Bayesian verification.

A text is the set of its word shingles. Texts whose MinHash signatures agree in a whole
band are candidates. A candidate pair is checked signature batch by signature batch: as
soon as the posterior probability of a similarity at or above the threshold falls below
the chosen miss probability, the pair is dropped. Survivors are verified on the full sets.

Large groups are kept linear. Equal sets are one node. First each member of a bucket is
compared with the bucket's hub only, which joins most of a group. Pairs inside one
component can add nothing any more, so only pairs across components are compared then,
in chunks; none is skipped. There, many pairs lie just below the threshold, so they are
compared by a long sketch that keeps a single bit of each of its hash functions: it tells
such pairs apart far better than a signature of the same size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import in_slices, map_batches, stored

BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
#: Signature values looked at before each decision.
BATCH = 25
#: Hash functions of the long sketch, one bit each, and those looked at before each decision.
BITS, BIT_BATCH = 2048, 256
#: Members of a bucket that are compared as one block.
CHUNK = 64
#: Bytes of text that a worker turns into shingles at once (a longer text on its own).
SLICE_BYTES = 1 << 20

_LOWER = bytes(32 if b in range(9, 14) else b + 32 if b in range(65, 91) else b for b in range(256))
_random = np.random.default_rng(20_240_501)
_LETTERS = _random.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_TIMES = _random.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)
_PLUS = _random.integers(0, 2**32, HASHES, np.uint32)
_POSITIONS = _random.integers(0, 2**64, 64, np.uint64) | np.uint64(1)
_BIT_TIMES = _random.integers(0, 2**32, BITS, np.uint32) | np.uint32(1)
_BIT_PLUS = _random.integers(0, 2**32, BITS, np.uint32)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    """1, base, base², ... modulo 2⁶⁴."""
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of the distinct ``words``-word shingles of each text.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer
    words is one shingle; one without words gives an empty set.
    """
    raw, start = [(text or "").encode() for text in texts], 0
    while start < len(raw):
        end, size = start, 0
        while end < len(raw) and (end == start or size + len(raw[end]) <= SLICE_BYTES):
            size += len(raw[end]) + 1
            end += 1
        yield from _slice_sets(raw[start:end], words)
        start = end


def _slice_sets(raw: list[bytes], words: int) -> Iterator[np.ndarray]:
    line = np.frombuffer((b" ".join(raw) + b" ").translate(_LOWER), np.uint8)
    room = 1 << int(len(line)).bit_length()
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[line] * _powers(_BASE, room)[:len(line)])])
    inside = np.concatenate([[False], line != 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    word = _mix((total[ends] - total[begins]) * _powers(_BACK, room)[begins])
    borders = np.searchsorted(begins, np.cumsum([0, *[len(x) + 1 for x in raw]]))
    joined = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        joined += word[k:k + len(joined)] * _POSITIONS[k]
    joined = _mix(joined)
    for first, last in zip(borders, borders[1:]):
        if last - first >= words:
            yield np.unique(joined[first:last - words + 1])
        elif last > first:
            short = (word[first:last] * _POSITIONS[32:32 + last - first]).sum(dtype=np.uint64)
            yield _mix(np.array([short + np.uint64(last - first)]))
        else:
            yield np.zeros(0, np.uint64)


def _signature(shingles: np.ndarray, times: np.ndarray, plus: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over the set."""
    low, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(times), 0xFFFFFFFF, np.uint32)
    step = (1 << 17) // len(times)
    for at in range(0, len(low), step):
        np.minimum(least, (low[at:at + step, None] * times + plus).min(0), out=least)
    return least


def _bit_sketch(shingles: np.ndarray) -> bytes:
    """One bit of the smallest value of each of ``BITS`` hash functions."""
    values = _signature(shingles, _BIT_TIMES, _BIT_PLUS)
    return np.packbits((values * np.uint32(0x85EBCA77)) >> np.uint32(31)).tobytes()


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, the set's 128-bit identity (one, two), band keys and signature."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 500):
            sizes, ones, twos, bands, signs = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1).to_pylist(), words):
                sizes.append(len(shingles))
                ones.append(shingles.sum(dtype=np.uint64))
                twos.append(_mix(shingles ^ np.uint64(_BASE)).sum(dtype=np.uint64))
                values = _signature(shingles, _TIMES, _PLUS)
                wide = values.astype(np.uint64).reshape(BANDS, ROWS)
                bands.append(_mix((wide * _POSITIONS[:ROWS]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * np.uint64(_BASE)))
                signs.append(((values * np.uint32(0x85EBCA77)) >> np.uint32(24)).astype(np.uint8).tobytes())
            keys = pa.array(np.concatenate([*bands, np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *[pa.array(np.array(x, np.uint64).view(np.int64)) for x in (ones, twos)],
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32()), keys), pa.array(signs, pa.binary())],
                names=["doc_id", "n_shingles", "one", "two", "bands", "sign"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, work, "doc_id long, n_shingles long, one long, two long, bands array<long>, sign binary")


@lru_cache(maxsize=8)
def least_agreements(threshold: float, miss: float, values: int = HASHES, batch: int = BATCH, chance: float = 1 / 256) -> tuple[int, ...]:
    """Fewest equal values after each batch with which a pair goes on.

    The prior of the similarity is uniform, and the values of a pair agree at the rate of
    its similarity, or by ``chance`` (once in 256 for the bytes of a signature). A pair
    ends once a similarity at or above the threshold has a posterior below ``miss``.
    """
    similarity = np.linspace(0, 1, 20_001)[1:-1]
    rate, high, least = similarity + (1 - similarity) * chance, similarity >= threshold, []
    for n in range(batch, values + 1, batch):
        for k in range(n + 1):
            chance = k * np.log(rate) + (n - k) * np.log1p(-rate)
            chance = np.exp(chance - chance.max())
            if chance[high].sum() >= miss * chance.sum():
                least.append(k)
                break
    return tuple(least)


def _survive(one: np.ndarray, two: np.ndarray, least: tuple[int, ...]) -> np.ndarray:
    """Indexes of the rows whose signatures pass every batch."""
    alive, equal = np.arange(len(one)), np.zeros(len(one), int)
    for k, fewest in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal = equal + (one[alive, part] == two[alive, part]).sum(1)
        alive, equal = alive[equal >= fewest], equal[equal >= fewest]
    return alive


def _bits_survive(one: np.ndarray, two: np.ndarray, left: np.ndarray, right: np.ndarray, least: tuple[int, ...]) -> np.ndarray:
    """Indexes of the pairs (one[left], two[right]) of long sketches that pass every batch."""
    alive, equal, width = np.arange(len(left)), np.zeros(len(left), int), BIT_BATCH // 64
    for k, fewest in enumerate(least):
        part = slice(k * width, (k + 1) * width)
        unequal = np.bitwise_count(one[:, part][left[alive]] ^ two[:, part][right[alive]]).sum(1, dtype=int)
        equal = equal + BIT_BATCH - unequal
        alive, equal = alive[equal >= fewest], equal[equal >= fewest]
    return alive


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _pairs_that_survive(pairs: DataFrame, signs: DataFrame, least: tuple[int, ...]) -> DataFrame:
    """Of the pairs (a, b), those that the signatures don't rule out."""
    side = lambda name, to: signs.select(F.col("node").alias(name), F.col("sign").alias(to))
    rows = pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = _survive(*(_matrix(batch.column(at), np.uint8, HASHES) for at in (2, 3)), least)
                yield batch.select([0, 1]).take(pa.array(keep))

    return map_batches(rows.select("a", "b", "left", "right"), work, "a long, b long")


def _pairs_across(members: DataFrame, least: tuple[int, ...]) -> DataFrame:
    """Surviving pairs of ``members`` (key, node, component, bands, bits) of one bucket, but different components.

    A pair that shares several buckets comes out of the first of them only.
    """
    hub = F.min_by("component", F.xxhash64("component", "key"))
    sides = stored(members.groupBy("key").agg(hub.alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("key", "main"), "mixed-buckets")
    open_ = stored(members.join(sides, "key").withColumn("rest", F.col("component") != F.col("main")).drop("main"), "open-members")
    sizes = stored(open_.groupBy("key", "rest").agg(F.ceil(F.count("*") / F.lit(float(CHUNK))).alias("chunks")), "open-sizes")
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks"))
    chunks = (open_.join(sizes, ["key", "rest"]).withColumn("chunk", chunk).repartition("key", "rest", "chunk")
              .groupBy("key", "rest", "chunk").agg(F.collect_list(F.struct("node", "component", "bands", "bits")).alias("rows")))
    chunks = stored(chunks, "open-chunks")
    one, two = chunks.where("rest").alias("one"), chunks.alias("two")
    pairs = one.join(two, F.expr("one.key = two.key and (not two.rest or one.chunk <= two.chunk)"))

    def arrays(column: pa.ListArray, at: int) -> tuple[np.ndarray, ...]:
        rows = column[at].values
        bands = rows.field("bands").flatten().to_numpy().reshape(-1, BANDS)
        return rows.field("node").to_numpy(), rows.field("component").to_numpy(), bands, _matrix(rows.field("bits"), np.uint64, BITS // 64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (a, group_a, bands_a, bits_a), (b, group_b, bands_b, bits_b) = arrays(batch.column(1), at), arrays(batch.column(2), at)
                differ = group_a[:, None] != group_b
                left, right = np.nonzero(np.triu(differ) if np.array_equal(a, b) else differ)
                keep = _bits_survive(bits_a, bits_b, left, right, least)
                left, right = left[keep], right[keep]
                shared = (bands_a[left] == bands_b[right]).argmax(1)
                here = bands_a[left, shared] == batch.column(0)[at].as_py()
                x, y = a[left[here]], b[right[here]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])

    return map_batches(pairs.select("one.key", F.col("one.rows").alias("one"), F.col("two.rows").alias("two")), work, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose full shingle sets reach the threshold."""
    side = lambda name, to: sets.select(F.col("node").alias(name), F.col("shingles").alias(to))
    shared, both = F.size(F.array_intersect("left", "right")), F.size("left") + F.size("right")
    return (pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")
            .where(100 * shared >= percent * (both - shared)).select("a", "b"))


def _full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """(node, shingles, bits) of ``nodes``, computed from the text of one of their documents."""
    wanted = nodes.select(F.col("doc_id").alias("id"), "node", "one", "two")
    rows = docs.join(wanted, docs["doc_id"].cast("long").eqNullSafe(F.col("id"))).select("node", "text", "one", "two")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 500):
            sets = list(shingle_sets(batch.column(1).to_pylist(), words))
            same = [int(x.sum(dtype=np.uint64).view(np.int64)) == one for x, one in zip(sets, batch.column(2).to_pylist(), strict=True)]
            ends = np.cumsum([0, *map(len, sets)])
            values = pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))
            made = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            bits = pa.array([_bit_sketch(x) for x in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), made, bits], names=["node", "shingles", "bits"]).filter(pa.array(same, pa.bool_()))

    return map_batches(rows, work, "node long, shingles array<long>, bits binary")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Texts are linked when 100 * shared shingles >= ``percent`` * all shingles of the two;
    ``component_id`` is the smallest doc_id that links reach. ``miss`` bounds the chance
    that one decision on signatures drops a pair at the threshold. A text without words is
    linked with nothing. Rows without doc_id take part; a component of only such rows has
    none, and its rows are kept. Rows that repeat a doc_id share its fate. An empty table
    gives an empty result. Only the columns doc_id (an integer) and text are read.
    """
    least = least_agreements(percent / 100, miss)
    rows = stored(_sketches(docs, words), "sketches")
    same_set = rows.where("n_shingles > 0").groupBy("one", "two").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sign").alias("sign"))
    nodes = stored(same_set.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min_by("node", F.xxhash64("node", "key")).alias("hub"), F.count("*").alias("n"))
    members = stored(keyed.join(stored(hubs.where("n > 1").select("key", "hub"), "buckets"), "key"), "bucket-members")
    in_buckets = stored(nodes.join(members.select("node").distinct(), "node"), "candidates")
    sets = stored(_full_sets(docs, in_buckets, words).dropDuplicates(["node"]), "candidate-sets")

    to_hub = members.where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = stored(_verified(stored(_pairs_that_survive(to_hub, in_buckets, least), "hub-pairs"), sets, percent), "hub-links")
    joined = stored(connected_components(links), "hub-components")
    grouped = members.drop("hub").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least_bits = least_agreements(percent / 100, miss, BITS, BIT_BATCH, 1 / 2)
    across = stored(_pairs_across(grouped.join(in_buckets.select("node", "bands"), "node").join(sets.select("node", "bits"), "node"), least_bits), "cross-pairs")
    more = stored(_verified(across, sets, percent), "cross-links")
    components = stored(connected_components(links.unionByName(more)), "components")

    labelled = nodes.select("node", "doc_id", "one", "two").join(components, "node", "left")
    labelled = stored(labelled.withColumn("component", F.coalesce("component", "node")), "labelled-sets")
    smallest = stored(labelled.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component-ids")
    of_set = stored(labelled.join(smallest, "component").select("one", "two", "component_id"), "set-components")
    some, none = rows.where("n_shingles > 0"), rows.where("n_shingles = 0")
    found = (some.join(of_set, ["one", "two"]).select("doc_id", "n_shingles", "component_id")
             .unionByName(none.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, with its own columns.

    Rows without doc_id stay, as nothing can name them; rows that repeat a doc_id share
    its fate.
    """
    gone = stored(near_duplicates(docs, words, percent, miss).where("not kept").select(F.col("doc_id").alias("__id")).distinct(), "near-copies")
    return docs.join(gone, docs["doc_id"].cast("long") == F.col("__id"), "left_anti")
