"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from profitlane.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars long, text string, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def prove(leaves, fanout):
    """Root of a list of digests, and for each the runs beside it, from the bottom up."""
    paths, level, owners = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = [range(k, min(k + fanout, len(level))) for k in range(0, len(level), fanout)]
        for run in runs:
            for at in run:
                for leaf in owners[at]:
                    paths[leaf].append(("".join(level[k] for k in run if k < at), "".join(level[k] for k in run if k > at)))
        level, owners = [digest("".join(level[k] for k in run)) for run in runs], [[i for k in run for i in owners[k]] for run in runs]
    return level[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_plain_version(spark, fanout):
    langs = [None, "de", "é", "z", "En", "en"]
    rows = [(i, None if i % 5 == 0 else f"s{i % 3}", langs[i * i % 6], None if i % 4 == 0 else i, None if i % 9 == 0 else "é🙂 " * (i % 7), "x") for i in range(75)]
    rows += [(None, "s", "alone", None, "", None), (7, "again", "en", 1, "t", "x")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5).withColumn("got", F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    groups = {lang: sorted(groups[lang], key=lambda r: (r[0] is not None, r[0], leaf_of(r))) for lang in sorted(groups, key=lambda x: (x is not None, (x or "").encode()))}
    built = {lang: prove([leaf_of(r) for r in members], fanout) for lang, members in groups.items()}
    root, tops = prove([subroot for subroot, _ in built.values()], fanout)
    want = {}
    for (lang, members), top in zip(groups.items(), tops, strict=True):
        for row, path in zip(members, built[lang][1], strict=True):
            want[(row[0], leaf_of(row))] = (built[lang][0], root, path + top, row[0] is None or row[0] % 7 != 0 or row[3] is None)
    got = merkle.build_manifest(docs, fanout=fanout, delivered={"n_chars": "got"}).withColumn("all", merkle.path_hash(F.col("path"))).collect()
    assert len(got) == len(rows)
    for r in got:
        subroot, _, path, verified = want[(r["doc_id"], r["leaf"])]
        assert (r["subroot"], r["root"], [tuple(p) for p in r["path"]], r["verified"]) == (subroot, root, path, verified)
        assert r["all"] == digest("".join(a + b for a, b in path)) and (r["folded_root"] == root) == verified


def test_manifests_of_few_rows(spark):
    one = spark.createDataFrame([(1, None, None, None, None, "x")], DOCS)
    row = merkle.build_manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == digest("1:1----") and row["path"] == [] and row["verified"]
    twice = merkle.build_manifest(one.unionByName(one)).collect()
    assert len(twice) == 2 and {r["root"] for r in twice} == {digest(digest("1:1----") * 2)}
    assert merkle.build_manifest(one.limit(0)).count() == 0
