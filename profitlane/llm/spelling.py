"""Grouping of spelling variants: each rare word with the frequent one it is a slip of.

Two words are near if one inserted, deleted or replaced letter tells them apart. All
rotations of every word, with a mark at its end, are brought into order. Rotated so that
the edited letter comes last, two near words agree in everything before it: a replaced
letter leaves words with the same beginning, a missing letter leaves a word that is this
beginning. Such a group holds at most one word per letter of the alphabet, so it is read
at once, and each word takes from it how many others are near and which is the most frequent.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import in_slices, map_batches, stored

#: Distinct words that a worker counts before it hands them on.
COUNTED = 200_000
END = "$"


def count_words(docs: DataFrame, min_chars: int = 6) -> DataFrame:
    """(word, n) for all words of at least ``min_chars`` letters, A-Z as a-z.

    Words are runs of a-z and the letters from À to ÿ.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{min_chars},}}")

    def counted(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in in_slices(batches, 200):
            for text in batch.column(0).to_pylist():
                found.update(run.findall((text or b"").lower().decode()))
            if len(found) > COUNTED:
                yield counted(found)
                found = Counter()
        yield counted(found)

    return map_batches(docs.select(F.col("text").cast("binary")), work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for each of ``words`` (word, n) that has a near one.

    ``best`` is the most frequent near word, the first in code-point order among equals, as
    (minus, word), where minus is its n below zero.
    """
    marked, me = F.concat("word", F.lit(END)), F.struct((-F.col("n")).alias("minus"), "word")
    turns = F.transform(F.sequence(F.lit(1), F.length(marked)), lambda at: F.concat(marked.substr(at, F.length(marked)), marked.substr(F.lit(1), at - 1)))
    turned = words.select(me.alias("me"), F.explode(turns).alias("turn"))
    start, last = F.expr("left(turn, length(turn) - 1)"), F.expr("right(turn, 1)")
    # A doubled letter can be left out at two places, with the same result: only the first counts.
    edited = turned.where(last != END).select(start.alias("start"), F.struct("me", (F.right(start, F.lit(1)) != last).alias("first")).alias("edited"))
    whole = turned.select(F.col("turn").alias("start"), F.col("me").alias("whole"))
    groups = (edited.unionByName(whole, allowMissingColumns=True).groupBy("start")
              .agg(F.array_sort(F.collect_list("edited")).alias("edited"), F.max("whole").alias("whole"))
              .where(F.size("edited") + F.col("whole").isNotNull().cast("int") > 1))
    shorter = groups.where("whole is not null").select("whole", F.filter("edited", lambda x: x["first"]).alias("edited")).where(F.size("edited") > 0)
    of_whole = shorter.select(F.col("whole").alias("me"), F.size("edited").alias("near"), F.col("edited")[0]["me"].alias("best"))
    each = groups.select("whole", F.size("edited").alias("n"), F.slice("edited", 1, 2)["me"].alias("top"), F.explode("edited").alias("it"))
    peer = F.when(F.col("it.me") != F.col("top")[0], F.col("top")[0]).otherwise(F.get("top", F.lit(1)))
    less = F.when(F.col("it.first"), F.col("whole"))
    of_edited = each.select(F.col("it.me").alias("me"), (F.col("n") - 1 + less.isNotNull().cast("int")).alias("near"), F.array_min(F.array(peer, less)).alias("best"))
    return (of_whole.unionByName(of_edited.where("near > 0")).groupBy(F.col("me.word").alias("word"))
            .agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def _follow(links: DataFrame, longest: int) -> DataFrame:
    """(word, root): ``links`` (word, form) followed to the end, twice as far in each round."""
    far = links.withColumnRenamed("form", "root")
    for turn in range(math.ceil(math.log2(max(longest, 1)))):
        on = far.select(F.col("word").alias("root"), F.col("root").alias("next"))
        far = stored(far.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"word-roots-{turn}")
    return far


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per frequent word of ``docs``: word, form, root, n, n_near, form_n.

    Words are runs of letters (a-z, À to ÿ, with A-Z as a-z) of at least ``min_chars``
    letters that occur ``min_count`` times or more in all texts. ``n_near`` other words differ
    by one letter. The most frequent of them is the word's ``form`` (the first in code-point
    order among equals), if it occurs at least ``ratio`` times as often; ``root`` is the end of
    the chain of forms, the word itself without one. Missing and empty texts add nothing,
    repeated rows count each time, an empty table gives an empty result, and other columns
    are not read. ``ratio`` must be above 1, or chains could turn in circles.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = stored(count_words(docs, min_chars).where(F.col("n") >= min_count), "words")
    found = words.join(near_words(words), "word", "left")
    form_n = F.when(-F.col("best.minus") >= ratio * F.col("n"), -F.col("best.minus"))
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form_n.alias("form_n"),
                                F.when(form_n.isNotNull(), F.col("best.word")).alias("form")), "word-forms")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = _follow(found.where("form is not null").select("word", "form"), 1 + int(math.log(most, ratio)))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
