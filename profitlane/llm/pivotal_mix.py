"""Mixing sources to target weights by pivotal rounding.

Every source gets a target number of words, and so each of its documents an expected
number of copies: target / size of the source. The whole part is taken as it is. The
fractions are rounded in pairs: mass moves from one document of the pair to the other,
in a random direction that keeps both expectations, until one of the two is a whole
number; their words together stay the same. The other goes on to the next pair.

The pairs form a reduction tree. A leaf rounds a few dozen documents of one source and
leaves at most one fraction, the next level pairs what the leaves left, and so on, so no
task ever sees a whole source, and a source misses its target by half a document at most.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Documents in a node of the reduction tree, on average.
FANOUT = 48


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_copies: float) -> DataFrame:
    """One row per source (source, size): adds ``target``.

    Sources in code-point order, a missing source last, take the weights in turn and
    share ``total_share`` of all words by weight. None gets more than ``most_copies``
    times its size; the excess is shared by weight among the rest until none is above.
    This works on one row per source, not on documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("weight", F.get(table, (F.row_number().over(order) - 1) % len(weights)))
              .withColumn("cap", F.col("size") * F.lit(float(most_copies))))
    filling = Window.orderBy((F.col("cap") / F.col("weight")), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("size").over(everything) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    filled = ranked.withColumn("level", level)
    # Sources whose cap lies below the level are full; the first that is not sets the level for the rest.
    reached = F.min(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return filled.select("source", F.col("size").alias("source_size"),
                         F.least("cap", F.coalesce(reached * F.col("weight"), F.col("cap"))).alias("target"))


def _draw(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) that depends on the arguments only."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 40)) / float(1 << 40)


def _round_group(units: Column, seed: int) -> Column:
    """Round the fractions of an array of (doc_id, size, part) in turn.

    Gives (open, done): the unit that is still a fraction, if any, and the rounded ones.
    """
    def step(state: Column, unit: Column) -> Column:
        held = state["open"]
        ratio = unit["size"] / held["size"]
        # What the held unit can gain and lose before one of the two is whole.
        gain = F.least(1 - held["part"], unit["part"] * ratio)
        loss = F.least(held["part"], (1 - unit["part"]) * ratio)
        change = F.when(_draw(seed, held["doc_id"], unit["doc_id"]) * (gain + loss) < loss, gain).otherwise(-loss)
        return F.transform(F.array(change), lambda moved: paired(state, held, unit, moved, ratio))[0]

    def paired(state: Column, held: Column, unit: Column, moved: Column, ratio: Column) -> Column:
        one, two = held["part"] + moved, unit["part"] - moved / ratio
        whole = lambda x: (x < 1e-9) | (x > 1 - 1e-9)
        made = lambda of, part: F.struct(of["doc_id"].alias("doc_id"), of["size"].alias("size"), part.alias("part"))
        first, second = made(held, F.round(one)), made(unit, F.round(two))
        none = F.lit(None).cast("struct<doc_id:bigint,size:bigint,part:double>")
        left = F.when(~whole(one), made(held, one)).when(~whole(two), made(unit, two)).otherwise(none)
        done = F.when(~whole(one), F.array(second)).when(~whole(two), F.array(first)).otherwise(F.array(first, second))
        return F.struct(left.alias("open"), F.concat(state["done"], done).alias("done"))

    kind = "struct<open:struct<doc_id:bigint,size:bigint,part:double>,done:array<struct<doc_id:bigint,size:bigint,part:double>>>"
    start = F.struct(F.lit(None).alias("open"), F.array().alias("done")).cast(kind)
    return F.aggregate(units, start, lambda state, unit: F.when(
        state["open"].isNull(), F.struct(unit.alias("open"), state["done"].alias("done"))).otherwise(step(state, unit)).cast(kind))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                most_copies: float = 2.0, seed: int = 11) -> DataFrame:
    """How many copies of each document the mix takes.

    Gives doc_id, source, size (words), source_size, target (of the source), copies and
    taken (copies times size). Equal tables and seeds give equal mixes. Documents without
    words take part with no copy. Rows that repeat a (doc_id, source), also those without
    doc_id, count as one document whose size is their sum; a missing source is a source of
    its own. Only doc_id, source and text are read; doc_id is an integer.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    sized = stored(sized.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mix-sizes")
    per_source = stored(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")), "mix-sources")
    targets = stored(source_targets(per_source.select("source", "size"), weights, total_share, most_copies)
                     .join(per_source.select(F.col("source").alias("s"), "docs"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "mix-targets")
    most = targets.agg(F.max("docs")).first()[0] or 0
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    of_source = targets.select(F.col("source").alias("s"), "source_size", "target", "docs")
    planned = sized.join(of_source, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("copies", share)
    planned = planned.withColumn("part", F.when(F.col("size") > 0, F.col("copies") - F.floor("copies")).otherwise(F.lit(0.0)))
    planned = stored(planned.withColumn("copies", F.when(F.col("size") > 0, F.floor("copies")).otherwise(F.lit(0))), "mix-plan")

    unit = F.struct("doc_id", "size", "part")
    level = planned.where("part > 1e-9").select("source", "docs", unit.alias("unit"))
    rounded, depth = [], 0
    while True:
        depth += 1
        nodes = F.ceil(F.col("docs") / F.lit(float(FANOUT**depth)))
        node = F.pmod(F.xxhash64(F.lit(seed + depth), "unit.doc_id"), nodes)
        level = (level.groupBy("source", "docs", node.alias("node"))
                 .agg(_round_group(F.array_sort(F.collect_list("unit")), seed).alias("state")))
        level = stored(level, f"mix-level-{depth}")
        rounded.append(level.select("source", F.explode("state.done").alias("unit")))
        level = level.where("state.open is not null").select("source", "docs", F.col("state.open").alias("unit"))
        if FANOUT**depth >= most:
            break
    # What a whole source leaves over is one document: the nearer whole number misses the target least.
    last = F.when(F.col("unit.part") > 0.5, 1.0).otherwise(0.0)
    rest = level.select("source", F.struct("unit.doc_id", "unit.size", last.alias("part")).alias("unit"))
    extra = rest
    for each in rounded:
        extra = extra.unionByName(each)
    extra = stored(extra.where("unit.part > 0.5").select(F.col("source").alias("s"), F.col("unit.doc_id").alias("d")), "mix-extra")
    mixed = planned.join(extra, F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("s")), "left")
    copies = (F.col("copies") + F.when(F.col("s").isNotNull() | F.col("d").isNotNull(), 1).otherwise(0)).cast("int")
    return (mixed.withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with each row as often as ``mix`` takes its document, with its own columns."""
    plan = mix.where("copies > 0").select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("copies").alias("__copies"))
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("__id")) & docs["source"].eqNullSafe(F.col("__source"))
    return docs.join(plan, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)
