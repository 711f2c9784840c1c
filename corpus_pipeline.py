"""Raw documents to training tokens in five stages.

Each stage takes (spark, docs, tables folder) and works on everything its predecessor
kept. All but the last return the columns of ``documents``; the last adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitlane.llm import block_names, bpe, minhash, pivotal_mix, string_kernel
from profitlane.llm.queries import byte_bpe_model
from profitlane.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter.

    Without labelled documents no language is known, and the letters alone decide.
    """
    model = string_kernel.train_language_model(docs, F.col("doc_id"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = string_kernel.identify_language(docs, model).where(F.col("lang_pred") != string_kernel.UNKNOWN)
    return known.select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return block_names.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their share of the mix."""
    return pivotal_mix.repeat_documents(docs, pivotal_mix.mix_sources(docs))


def encode_and_decode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the tokens of every text, their number, and whether they decode to the text."""
    decoded = bpe.encode_and_decode(docs, byte_bpe_model())
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long")).withColumn("decodes", same).drop("decoded")


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("tokens", encode_and_decode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one returns."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
