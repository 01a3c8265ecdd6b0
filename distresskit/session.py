"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    When the session names none, a folder in its warehouse is used, which all
    executors share as well.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    folder = (configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/_shared").rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/runs/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the shared folder.

    The returned frame reads that table: later passes reuse it instead of
    recomputing the plan, and a lost executor re-reads it from shared storage.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
