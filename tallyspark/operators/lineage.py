"""Cutting lineage in iterative and multi-pass plans.

Checkpoints go to the shared folder the cluster names in
``spark.checkpoint.dir`` (or the one set on the SparkContext); a lost executor
then costs a re-read, not a replay of every earlier iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if none is configured."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to shared storage that every executor can reach"
        )
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and return it."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)
