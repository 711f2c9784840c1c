"""Exact deduplication by naming text blocks with integers.

Texts are cut into fixed-size blocks. All distinct blocks are sorted and numbered,
so equal blocks share one integer name. Then adjacent names are paired and the
distinct pairs are numbered again, halving the sequence until each document has a
single name. Two documents have equal block counts and equal names exactly when
their texts are equal: no step decides equality by a hash.

Documents find the name of a block through a 128-bit address. The addresses are
checked against the blocks themselves: were one shared by two blocks, the blocks
would be addressed again with another seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: Short enough for most texts to have several blocks.
BLOCK_CHARS = 512


def collapse_white_space(text: Column) -> Column:
    """Each run of ASCII white space as one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _numbered(values: DataFrame, label: str) -> DataFrame:
    """The rows of ``values``, all different, in one order over all partitions; ``name`` is the place of each.

    Equal values get equal names however they are partitioned. Only the number of rows in
    each range of the order is brought together.
    """
    ranked = values.repartitionByRange(*values.columns).sortWithinPartitions(*values.columns)
    ranked = stored(ranked.withColumn("id", F.monotonically_increasing_id()), label).withColumn("part", F.shiftright("id", 33))
    sizes = ranked.groupBy("part").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return ranked.join(F.broadcast(starts), "part").select(*values.columns, (F.col("id") + F.col("shift")).alias("name"))


def _name_blocks(rows: DataFrame, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """The rows with the addresses (a, b) of their blocks, and the name of every address."""
    seed = 0
    while True:
        cut = F.regexp_extract_all("norm", F.lit(f"(?s).{{1,{block_chars}}}+"), F.lit(0))
        blocks = rows.withColumn("blocks", F.when(F.col("norm") == "", F.array(F.lit(""))).otherwise(cut))
        address = lambda b: F.struct(F.xxhash64(b, F.lit(seed)).alias("a"), F.xxhash64(F.lit(seed + 1), b).alias("b"))
        each = blocks.select(F.explode("blocks").alias("block")).select(address(F.col("block")).alias("at"), "block")
        found = stored(each.select("at.a", "at.b", "block").distinct().select("a", "b"), "blocks")
        if found.groupBy("a", "b").count().where("count > 1").isEmpty():
            return blocks.withColumn("at", F.transform("blocks", address)).drop("blocks", "norm"), _numbered(found, "block-names")
        seed += 2


def name_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, text_sha256, n_blocks and name.

    Rows have equal (n_blocks, name) exactly when their texts are equal after each
    run of ASCII white space became one space. A missing text counts as empty.
    """
    rows = docs.select("doc_id", collapse_white_space(F.col("text")).alias("norm"))
    rows = rows.withColumn("text_sha256", F.sha2("norm", 256))
    addressed, names = _name_blocks(rows, block_chars)
    addressed = stored(addressed.withColumn("row", F.monotonically_increasing_id()), "block-addresses")
    level = addressed.select("row", F.size("at").alias("n_blocks"), F.posexplode("at").alias("pos", "at"))
    level = stored(level.select("row", "n_blocks", "pos", "at.a", "at.b").join(names, ["a", "b"]).select("row", "n_blocks", "pos", "name"), "names-0")
    done, depth = level.where("n_blocks = 1"), 0
    longest = level.agg(F.max("n_blocks")).first()[0] or 1
    while 2**depth < longest:
        depth += 1
        at = lambda side: F.max(F.when(F.col("pos") % 2 == side, F.col("name")))
        pairs = (level.where(F.col("n_blocks") > 2 ** (depth - 1))
                 .groupBy("row", "n_blocks", F.floor(F.col("pos") / 2).alias("half"))
                 .agg(F.coalesce(at(0), F.lit(-1)).alias("left"), F.coalesce(at(1), F.lit(-1)).alias("right"))
                 .withColumnRenamed("half", "pos"))
        pairs = stored(pairs, f"pairs-{depth}")
        names = _numbered(pairs.select("left", "right").distinct(), f"pair-names-{depth}")
        level = stored(pairs.join(names, ["left", "right"]).select("row", "n_blocks", "pos", "name"), f"names-{depth}")
        done = done.unionByName(level.where(F.col("n_blocks") <= 2**depth))
    return addressed.select("row", "doc_id", "text_sha256").join(done.select("row", "n_blocks", "name"), "row")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of rows with equal texts (white-space runs count as one space, a missing text as
    empty) the one with the smallest doc_id stays. Rows without doc_id stay only if the
    whole group has none, and then one of them does; of rows that repeat the smallest
    doc_id one stays. An empty table gives an empty result. Only the columns doc_id and
    text are read.
    """
    named = stored(name_texts(docs, block_chars), "text-names")
    first = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row"))
    groups = stored(named.groupBy("n_blocks", "name").agg(first.alias("first"), F.count("*").alias("group_size")), "text-groups")
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with their own columns."""
    keep = exact_duplicates(docs, block_chars).where("kept").select(
        F.col("doc_id").alias("__keep_id"), F.col("text_sha256").alias("__keep_text"))
    text = F.sha2(collapse_white_space(docs["text"]), 256)
    hit = docs["doc_id"].eqNullSafe(F.col("__keep_id")) & (text == F.col("__keep_text"))
    joined = docs.join(stored(keep, "kept-texts"), hit)
    return joined.dropDuplicates(["__keep_id", "__keep_text"]).select(*docs.columns)
