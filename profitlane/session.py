"""Spark session settings and shared work folders.

All timestamps are UTC; ANSI SQL semantics stay on so that invalid casts and
overflows fail instead of silently turning into NULL (parsers that must be
lenient use ``try_*`` functions explicitly). Adaptive execution re-plans
joins and shuffle partitions at runtime from the actual sizes.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Every sheet cell passes through a trim-and-null expression; inferring
    # constraints over dozens of such aliases makes the optimizer's
    # constraint sets grow combinatorially, while the inferred IS NOT NULL
    # filters would buy nothing here.
    "spark.sql.constraintPropagation.enabled": "false",
    # Java only interprets methods of more than 8000 bytes. Cleaning and typing a wide
    # sheet makes longer ones, unless Spark is told to split the work into small methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "profitlane",
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (the UI stays off)."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return configure(b.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only where none is set."""
    root = checkpoint_root(spark)
    if root:
        return root
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, under the shared checkpoint folder.

    A cluster names that folder in ``spark.checkpoint.dir``. Only a local
    session without the setting (a test or a laptop run) gets a new
    scratch folder of its own.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="run-"))
    return f"{root.rstrip('/')}/profitlane/{label}-{uuid.uuid4().hex[:12]}"
