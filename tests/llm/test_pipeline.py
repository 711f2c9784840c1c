"""The pipeline from raw documents to tokens, on a small folder that the test writes."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")


def test_pipeline_keeps_one_of_each_text_and_encodes_it(spark, tmp_path):
    draw = random.Random(1)
    vocabulary = {"en": "the of and to in is that with for was house water".split(), "de": "der die und in den von zu das mit sich haus wasser".split()}
    texts = [(lang, " ".join(draw.choice(vocabulary[lang]) + str(draw.randint(0, 99)) for _ in range(120))) for lang in ("en", "de") * 40]
    rows = [(i, text, lang, "ab"[i % 2], len(text)) for i, (lang, text) in enumerate(texts)]
    rows += [(100, texts[0][1], "en", "a", 1), (101, texts[1][1] + " more", None, "b", 1), (102, "12 34 !", "en", "a", 7), (103, None, None, None, None), (104, "", "en", "a", 0)]
    write(spark, tmp_path, rows)
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r["decodes"] and r["n_tokens"] > 0 for r in got)
    assert {r["doc_id"] for r in got} <= set(range(80)) and len({r["doc_id"] for r in got}) >= 40
    assert max(sum(r["doc_id"] == i for r in got) for i in range(80)) <= 2


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_every_stage_takes_an_empty_table(spark, tmp_path, name):
    docs = spark.createDataFrame([], DOCS)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).count() == 0
