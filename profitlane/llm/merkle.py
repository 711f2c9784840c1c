"""A Merkle manifest of a table: one root hash for all rows, and a proof for each.

Every row is hashed into a leaf. The leaves of one group (such as a language) form a
tree, and the roots of the groups form one more tree, so a group can be checked or
replaced on its own. A row's proof holds the hashes beside its path to the root; whoever
has the root can check the row with them, without the rest of the table.

Each level joins its nodes with the nodes beside them by position (the other one of a
pair, or the other slots of a wider run). The nodes in slot zero then give the parents.
A level is half the size of the one below it, so all levels together cost two of the first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_hash(values: Sequence[Column]) -> Column:
    """SHA-256 over all values, each with its length, so that none can run into the next."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: list[str], label: str) -> DataFrame:
    """``rows`` with ``at``, the position in their ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted by range. Only row counts of each range and tree are summed up.
    """
    ranked = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranked = stored(ranked.withColumn("rank", F.monotonically_increasing_id()).withColumn("part", F.shiftright("rank", 33)), label)
    counts = ranked.groupBy("tree", "part").agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = counts.select("tree", "part", "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("start"), F.sum("n").over(tree).alias("size"))
    return (ranked.join(starts, ["tree", "part"]).withColumn("at", F.col("start") + F.col("rank") - F.col("first"))
            .drop("part", "rank", "first", "start"))


def _hash_levels(nodes: DataFrame, fanout: int, label: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees, and their roots.

    ``nodes`` has tree, at, size and digest. Each level adds the digests to the left
    (``before``) and to the right (``after``) of a node in its run. A tree that is down to one
    node keeps it as it is.
    """
    left, levels = nodes.agg(F.max("size")).first()[0] or 1, []
    while left > 1:
        slot, linked = F.col("at") % fanout, nodes
        for offset in range(1, fanout):
            beside = F.col("at").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("at") - slot + (slot + offset) % fanout
            others = nodes.select("tree", F.col("at").alias("beside"), F.col("digest").alias(f"digest{offset}"))
            linked = linked.withColumn("beside", beside).join(others, ["tree", "beside"], "left").drop("beside")
        sides = [F.concat_ws("", *[F.when(((slot + o) >= fanout) == F.lit(lower), F.col(f"digest{o}")) for o in range(1, fanout)]) for lower in (True, False)]
        linked = linked.select(*nodes.columns, sides[0].alias("before"), sides[1].alias("after"))
        levels.append(stored(linked, f"{label}-{len(levels)}"))
        parent = F.when(F.col("size") > 1, F.sha2(F.concat("digest", "after"), 256)).otherwise(F.col("digest"))
        nodes = levels[-1].where(slot == 0).select(
            "tree", F.floor(F.col("at") / fanout).alias("at"), F.ceil(F.col("size") / fanout).alias("size"), parent.alias("digest"))
        left = -(-left // fanout)
    return levels, nodes


def _with_paths(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """The lowest level with ``path``: what lies before and after each node, up to the root.

    ``roots`` (tree, at, path and more) says how the path goes on; its other columns come along.
    """
    found = roots
    for level in reversed(levels):
        above = found.select(*[F.col(c).alias("up" if c == "at" else c) for c in found.columns if c in roots.columns])
        joined = level.withColumn("up", F.floor(F.col("at") / fanout)).join(above, ["tree", "up"]).drop("up")
        step = F.array(F.struct("before", "after"))
        found = joined.withColumn("path", F.when(F.col("size") > 1, F.concat(step, "path")).otherwise(F.col("path")))
    return found


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda digest, side: F.sha2(F.concat(side["before"], digest, side["after"]), 256))


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, key: str = "doc_id", group: str = "lang", fanout: int = 2,
                   delivered: Mapping[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs``: key, leaf, subroot, root, path, folded_root, verified.

    Rows of one ``group`` ascend by ``key`` (missing ones first, repeated ones in any fixed
    order), groups by the bytes of their name (a missing one first). ``delivered`` names, for
    some fields, the columns that hold what a reader received: ``folded_root`` is what the
    received row leads to, and ``verified`` tells whether that is the root. Missing values
    take part like any other; a lone row is its group's subroot. An empty table gives an
    empty result. Other columns are not read.
    """
    leaf = row_hash([F.col(c) for c in fields])
    received = {c: F.col((delivered or {}).get(c, c)) for c in fields}
    same = F.lit(True)
    for name in delivered or {}:
        same = same & received[name].eqNullSafe(F.col(name))
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(F.col(key).alias("key"), tree.alias("tree"), leaf.alias("digest"),
                         F.when(~same, row_hash(list(received.values()))).alias("other"), F.monotonically_increasing_id().alias("row"))
    placed = _placed(stored(leaves, "leaves"), ["key", "digest", "row"], "sorted-leaves").drop("row")
    levels, subroots = _hash_levels(placed, fanout, "row-hashes")
    groups = stored(subroots.select("tree", "digest"), "subroots")
    forest = _placed(groups.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name")), ["name"], "sorted-subroots")
    group_levels, top = _hash_levels(forest, fanout, "group-hashes")
    empty = F.array().cast("array<struct<before:string,after:string>>")
    over = top.select("tree", "at", F.col("digest").alias("root"), empty.alias("path"))
    over = _with_paths(group_levels, over, fanout) if group_levels else forest.withColumn("root", F.col("digest")).withColumn("path", empty)
    over = stored(over.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("subroot"), "root", "path"), "group-paths")
    found = _with_paths(levels, over, fanout) if levels else placed.join(over.drop("at"), "tree")
    found = found.withColumn("folded_root", fold_path(F.coalesce("other", "digest"), F.col("path")))
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def path_hash(path: Column) -> Column:
    """One SHA-256 for all hashes of a path, from the leaf up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["before"], side["after"])), ""), 256)
