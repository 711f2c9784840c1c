"""Near-duplicate vectors by dual traversal of a cover tree.

A cover tree nests balls whose radii shrink from level to level. Two balls whose centres
are further apart than both radii plus the distance that the threshold allows hold no
pair, so whole branches drop out, and what is left is compared exactly.

The upper levels are tables. A ball with many vectors is divided around some of its own,
every vector going to the nearest of them, until each ball fits into one task. The balls
are then traversed in pairs, level by level, from their centres and radii alone. The
vectors are only sent for pairs of smallest balls that stay, each with the lower levels of
its tree, which is grown once. The balls of a label are dealt to a few sets, and one task
compares those of two sets, so that a ball is sent once per set and not once per pair.
A pair returns a link count and one link towards the smallest partner per vector, never
the pairs themselves. Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import map_batches, map_groups, stored

#: Vectors that a ball may hold without being divided in the tables.
CHUNK = 1024
#: Balls that one ball is divided into, at most.
FAN = 64
#: Sets that the balls of one label are dealt to, at least: how often a vector is sent at most.
SETS = 8
#: Numbers that the vectors of one set hold, about; larger labels get more sets.
SET_NUMBERS = 8_000_000
#: A ball with so few vectors is not divided further in a task.
LEAF = 24
#: Distances are compared with this much room for rounding.
ROOM = 1e-6

NODES = "node long, copies long, vector array<double>"
TREE = "ball string, nodes array<long>, copies array<long>, vectors array<double>, centre array<long>, radius array<double>, first array<long>, last array<long>, parent array<long>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


class CoverTree:
    """Balls over vectors: ``centre`` (a vector's place), ``radius``, ``parent``, and the places ``first`` to ``last`` they hold.

    ``order`` lists the vectors so that every ball holds neighbouring places.
    """

    def __init__(self, vectors: np.ndarray):
        self.unit, self.order = _unit(vectors), []
        self.centre, self.radius, self.first, self.last, self.parent = [], [], [], [], []
        self._ball(np.arange(len(vectors)), 0, 2.0, -1)
        place = np.argsort(self.order)
        self.centre = place[self.centre]

    def _ball(self, rows: np.ndarray, centre: int, reach: float, parent: int) -> None:
        away = np.linalg.norm(self.unit[rows] - self.unit[centre], axis=1)
        at = len(self.centre)
        self.centre.append(centre)
        self.radius.append(float(away.max()))
        self.parent.append(parent)
        self.first.append(len(self.order))
        self.last.append(len(self.order) + len(rows))
        if len(rows) <= LEAF or self.radius[at] <= ROOM:
            self.order.extend(rows.tolist())
            return
        while reach / 2 >= self.radius[at]:
            reach /= 2
        rest, child = rows, centre
        while len(rest):
            near = np.linalg.norm(self.unit[rest] - self.unit[child], axis=1) <= reach / 2
            self._ball(rest[near], child, reach / 2, at)
            rest = rest[~near]
            child = rest[0] if len(rest) else child


class GrownTree:
    """A tree read back from its row: the vectors in their places, and the balls below each ball."""

    def __init__(self, row: pa.StructScalar):
        part = lambda name: row[name].values.to_numpy()
        self.nodes, self.copies = part("nodes"), part("copies")
        self.vectors = part("vectors").reshape(len(self.nodes), -1)
        self.size = np.linalg.norm(self.vectors, axis=1)
        self.radius, self.first, self.last = part("radius"), part("first"), part("last")
        self.middle = self.vectors[part("centre")] / self.size[part("centre")][:, None]
        self.children: list[list[int]] = [[] for _ in self.radius]
        for ball, parent in enumerate(part("parent")[1:].tolist(), 1):
            self.children[parent].append(ball)

    def close_to(self, other: GrownTree, distance: float) -> Iterator[tuple[slice, slice]]:
        """Places of the two trees that may hold pairs within ``distance``.

        The children of two open balls are tested against each other in one matrix product.
        """
        open_ = [(0, 0)]
        while open_:
            a, b = open_.pop()
            ours, theirs = self.children[a] or [a], other.children[b] or [b]
            cosine = self.middle[ours] @ other.middle[theirs].T
            reach = self.radius[ours][:, None] + other.radius[theirs] + distance
            for i, j in zip(*np.nonzero(np.sqrt(np.maximum(0, 2 - 2 * cosine)) <= reach)):
                x, y = ours[i], theirs[j]
                if self.children[x] or other.children[y]:
                    open_.append((x, y))
                else:
                    yield slice(self.first[x], self.last[x]), slice(other.first[y], other.last[y])

    def links(self, other: GrownTree, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (place here, place in ``other``) whose cosine reaches the threshold."""
        left, right = [np.zeros(0, int)], [np.zeros(0, int)]
        for a, b in self.close_to(other, _distance(threshold)):
            i, j = np.nonzero(self.vectors[a] @ other.vectors[b].T / (self.size[a][:, None] * other.size[b]) >= threshold)
            left.append(i + a.start)
            right.append(j + b.start)
        return np.concatenate(left), np.concatenate(right)


def _distance(threshold: float) -> float:
    """How far apart two unit vectors with this cosine are, with room for rounding."""
    return float(np.sqrt(max(0.0, 2 - 2 * threshold))) + ROOM


def _summary(ids: np.ndarray, weight: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Per linked vector its number of partners, and the smallest id its links reach here."""
    count = np.bincount(left, weight[right], len(ids)).astype(np.int64)
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        if (before == root).all():
            break
    hit = count > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(count[hit]), pa.array(root[hit])], names=["node", "links", "root"])


def _to_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move the vectors of a ball to the nearest of its centres; equally near ones take turns."""
    for batch in batches:
        for at in range(batch.num_rows):
            rows, centres = batch["rows"][at].values, batch["centres"][at].values
            unit = _unit(_matrix(rows.field("vector"), len(rows)))
            middle = _unit(_matrix(centres, len(centres)))
            away = np.sqrt(np.maximum(0, 2 - 2 * unit @ middle.T))
            near = away <= away.min(axis=1)[:, None] + ROOM
            turn = np.arange(len(rows)) % near.sum(axis=1)
            to = (near.cumsum(axis=1) > turn[:, None]).argmax(axis=1)
            parent = batch["ball"][at].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{parent}.{i}" for i in to]), pa.array([parent] * len(rows)), pa.array(away[np.arange(len(rows)), to]),
                 *[rows.field(name) for name in ("node", "copies", "vector")]],
                names=["ball", "parent", "away", "node", "copies", "vector"])


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lower levels of the tree, one row per smallest ball of the tables."""
    for batch in batches:
        for at in range(batch.num_rows):
            rows = batch["rows"][at].values
            vectors = _matrix(rows.field("vector"), len(rows))
            tree = CoverTree(vectors)
            lists = [rows.field("node").to_numpy()[tree.order], rows.field("copies").to_numpy()[tree.order], vectors[tree.order].ravel(),
                     tree.centre, np.array(tree.radius), *[np.array(x, np.int64) for x in (tree.first, tree.last, tree.parent)]]
            yield pa.RecordBatch.from_arrays([batch["ball"].slice(at, 1), *[pa.array([x]) for x in lists]],
                                             names=[field.split()[0] for field in TREE.split(", ")])


def _divide(rows: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Divide balls until none holds more than ``CHUNK`` vectors.

    Takes rows (ball, node, copies, vector). Returns them with their smallest ball, and per
    level the new balls: parent, ball, radius, centre.
    """
    gathered = F.collect_list(F.struct("node", "copies", "vector")).alias("rows")
    small, levels = [], []
    while True:
        sizes = stored(rows.groupBy("ball").agg(F.count("*").alias("size")), "ball-sizes")
        sized = rows.join(sizes, "ball")
        small.append(sized.where(F.col("size") <= CHUNK).select("ball", "node", "copies", "vector"))
        large = sized.where(F.col("size") > CHUNK)
        if sizes.where(F.col("size") > CHUNK).isEmpty():
            return reduce(DataFrame.unionByName, small), levels
        piece = F.pmod(F.xxhash64("node", "ball"), F.ceil(F.col("size") / CHUNK)).alias("piece")
        pieces = stored(large.groupBy("ball", "size", piece).agg(gathered), "ball-pieces")
        some = F.slice("rows.vector", F.lit(1), F.least(F.lit(FAN), F.ceil(2 * F.col("size") / CHUNK)).cast("int"))
        centres = stored(pieces.groupBy("ball").agg(F.min_by(some, "piece").alias("centres")), "ball-centres")
        moved = map_batches(pieces.join(centres, "ball").select("ball", "rows", "centres"), _to_nearest, f"ball string, parent string, away double, {NODES}")
        rows = stored(moved, "balls")
        centre = centres.select("ball", F.posexplode("centres").alias("at", "centre")).select(F.concat_ws(".", "ball", "at").alias("ball"), "centre")
        levels.append(stored(rows.groupBy("parent", "ball").agg(F.max("away").alias("radius")).join(centre, "ball"), "ball-level"))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _close_balls(roots: DataFrame, levels: list[DataFrame], distance: float) -> DataFrame:
    """Pairs (one, two) of smallest balls that may hold vectors within ``distance``; every ball is also paired with itself."""
    pairs = roots.select(F.col("ball").alias("one"), F.col("ball").alias("two"))
    if not levels:
        return pairs
    balls = reduce(DataFrame.unionByName, levels).select("parent", "ball", "radius", F.transform("centre", lambda x: x / F.sqrt(_dot("centre", "centre"))).alias("centre"))
    balls = stored(balls, "all-balls")
    whole = balls.select("ball", "radius", "centre").unionByName(roots.select("ball"), allowMissingColumns=True).join(balls.select(F.col("parent").alias("ball")).distinct(), "ball", "left_anti")
    below = stored(balls.unionByName(whole.withColumn("parent", F.col("ball"))), "balls-below")
    side = lambda name: below.select(F.col("parent").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("ball", "radius", "centre")])
    apart = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * _dot("one_centre", "two_centre")))
    same = F.col("one_ball") == F.col("two_ball")
    for _ in levels:
        found = pairs.join(side("one"), "one").join(side("two"), "two")
        found = found.where((F.col("one") != F.col("two")) | (F.col("one_ball") <= F.col("two_ball")))
        found = found.where(same | (apart <= F.col("one_radius") + F.col("two_radius") + distance))
        pairs = stored(found.select(F.col("one_ball").alias("one"), F.col("two_ball").alias("two")), "ball-pairs")
    return pairs


def _deal(pairs: DataFrame, outer: DataFrame) -> DataFrame:
    """Where each ball is needed: the two sets (root, low, high) compared there, and its partners among them.

    Of a pair, only the first ball names the other as a partner.
    """
    sets = outer.groupBy(F.col("ball").alias("root")).agg(F.greatest(F.lit(SETS), F.ceil(F.sum(F.size("vector")) / SET_NUMBERS)).alias("sets"))
    own = lambda ball: F.pmod(F.xxhash64(ball), "sets")
    dealt = pairs.withColumn("root", F.substring_index("one", ".", 1)).join(sets, "root")
    dealt = dealt.select("root", F.least(own("one"), own("two")).alias("low"), F.greatest(own("one"), own("two")).alias("high"), "one", "two")
    place = ["root", "low", "high"]
    needed = dealt.select(*place, F.col("one").alias("ball"), F.col("two").alias("partner")).unionByName(
        dealt.select(*place, F.col("two").alias("ball"), F.lit(None).cast("string").alias("partner")))
    return needed.groupBy(*place, "ball").agg(F.collect_list("partner").alias("partners"))


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors are linked when their labels are equal and their cosine, in double precision,
    is at least ``threshold``. ``component_id`` is the smallest vec_id that links reach. A
    vector links with nothing if its label is missing or it is missing, empty, zero, or
    holds missing or non-finite numbers; vectors of different lengths are never linked.
    Rows that repeat a vec_id are vectors of their own. An empty table gives an empty result.
    """
    value = F.col("embedding").cast("array<double>")
    sound = (F.col("label").isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(value, lambda x: x != 0))
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"), value.alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"))
    nodes = rows.where("sound").groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    # The outermost balls hold the vectors of one label and length. Very large or small ones are scaled, so that squares stay finite.
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = F.when(largest.between(1e-100, 1e100), F.col("vector")).otherwise(F.transform("vector", lambda x: x / largest))
    outer = nodes.select(F.concat_ws("/", F.size("vector"), F.hex("label")).alias("ball"), "node", "copies", scaled.alias("vector"))
    smallest_balls, levels = _divide(outer)
    trees = smallest_balls.groupBy("ball").agg(F.collect_list(F.struct("node", "copies", "vector")).alias("rows"))
    trees = stored(map_batches(trees, _grow, TREE), "trees")
    pairs = _close_balls(outer.select("ball").distinct(), levels, _distance(threshold))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, close = {}, []
        for batch in batches:
            for at in range(batch.num_rows):
                ball = batch["ball"][at].as_py()
                trees[ball] = GrownTree(batch["tree"][at])
                close += [(ball, other) for other in batch["partners"][at].as_py()]
        for ball, other in close:
            one, two = trees[ball], trees[other]
            left, right = one.links(two, threshold)
            if ball == other:
                yield _summary(one.nodes, one.copies, left[left != right], right[left != right])
            elif len(left):
                right = right + len(one.nodes)
                yield _summary(np.r_[one.nodes, two.nodes], np.r_[one.copies, two.copies], np.r_[left, right], np.r_[right, left])

    sent = _deal(pairs, outer).join(trees.select("ball", F.struct(*[c for c in trees.columns if c != "ball"]).alias("tree")), "ball")
    found = stored(map_groups(sent, ["root", "low", "high"], work, "node long, links long, root long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(links, "node", "left").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = stored(known.select("label", "vector", "vec_id", "copies", "links", "component"), "vector-components")
    smallest = stored(known.groupBy("component").agg(F.min("vec_id").alias("component_id")), "vector-component-ids")
    of_vector = stored(known.join(smallest, "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "vector-results")
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = rows.where("sound").join(of_vector, ["label", "vector"]).select("vec_id", "n_links", "component_id").unionByName(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
