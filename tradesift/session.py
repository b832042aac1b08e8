"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI casts, adaptive execution.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_KEY = "spark.tradesift.warehouse"


def build_session(app_name: str = "tradesift", master: str | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for tables this package writes.

    ``spark.tradesift.warehouse`` if set, else a folder under the session's
    ``spark.checkpoint.dir``.  Only a ``local[...]`` session without either
    setting gets a scratch folder of its own; a cluster session must name one.
    """
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if not ckpt:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {WAREHOUSE_KEY} or spark.checkpoint.dir to a shared folder before running jobs that write tables"
            )
        # A single-machine session has no shared file system to name; its own
        # scratch folder is the shared folder, and the session keeps using it
        # (the checkpoint setting itself cannot change in a running session).
        root = tempfile.mkdtemp(prefix="tradesift-") + "/tradesift"
        spark.conf.set(WAREHOUSE_KEY, root)
        return root
    return ckpt.rstrip("/") + "/tradesift"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Used where one intermediate feeds several branches of a plan: the branches
    then scan the written copy instead of recomputing its shuffles, and the
    lineage is cut so a lost executor does not replay the whole history.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
