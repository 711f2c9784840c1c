"""Ready reports of the corpus operators over a folder of tables.

Each function takes (spark, tables folder) and returns one row per row of its table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    block_names,
    bpe,
    common_lines,
    cover_tree,
    factorization,
    minhash,
    page_text,
    pivotal_mix,
    string_kernel,
    surrogates,
    token_spans,
)
from .tables import id_remainder, read_table


def byte_bpe_model(folder: str | None = None) -> str:
    """Content of the byte-level BPE vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return block_names.exact_duplicates(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every text, and digests of its ids and of the text they decode to."""
    model = byte_bpe_model()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, model).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document: 150 % of all words, at most two copies."""
    mix = pivotal_mix.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every text; a quarter of the ids is held out of the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", id_remainder(F.col("doc_id"), 4) == 2)
    model = string_kernel.train_language_model(docs.where("not held_out"), F.col("doc_id"))
    return string_kernel.identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts that share at least 80 % of their four-word shingles."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), words=4)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text; a fifth of the ids is held out of the fit."""
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = factorization.train_toxicity_model(docs, labels)
    return factorization.score_toxicity(docs.withColumn("held_out", held_out), model).drop("text")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    return cover_tree.near_vectors(read_table(spark, folder, "embeddings"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every text, from one encoding of the whole text."""
    return token_spans.count_section_tokens(read_table(spark, folder, "documents"), byte_bpe_model())


def main_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    return page_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with its personal data replaced.

    The key comes from SURROGATE_KEY. Without it each run draws its own, so nobody can turn
    the surrogates back, and they differ from run to run.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex(32))


def texts_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every text before and after those that ten documents or more share are dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = common_lines.drop_common_lines(docs, min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
