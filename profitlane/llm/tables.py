"""Stored intermediate tables and label-free row tests shared by the operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from profitlane.session import work_dir

PACKAGE_HOME = str(Path(__file__).resolve().parents[2])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of the table, not a
    recomputation, and values that depend on the run (row numbers) stay as they are.
    """
    path = work_dir(df.sparkSession, f"llm-{label}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_remainder(key: Column, modulus: int) -> Column:
    """CRC-32 of the key's text modulo ``modulus``; a missing key counts as 0."""
    return F.coalesce(F.crc32(key.cast("string")) % modulus, F.lit(0))


def in_slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds the Python values of few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _show_package(spark: SparkSession) -> None:
    """Let workers also look for this package in the caller's folder."""
    settings = spark.sparkContext.environment
    paths = [p for p in settings.get("PYTHONPATH", "").split(os.pathsep) if p]
    if PACKAGE_HOME not in paths:
        settings["PYTHONPATH"] = os.pathsep.join([*paths, PACKAGE_HOME])


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``mapInArrow``, where workers find this package."""
    _show_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def map_groups(df: DataFrame, keys: list[str], work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema: StructType | str) -> DataFrame:
    """``applyInArrow`` on the groups of ``keys``, where workers find this package."""
    _show_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(work, schema)
