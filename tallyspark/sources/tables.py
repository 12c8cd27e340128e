"""Reading the raw extracts.

A table is stored as ``<base_dir>/<name>.parquet``, a single file or a folder
of part files. Every read uses the declared schema, so types never drift with
the files and no footer sampling runs on large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the raw extracts under one folder.

    Each attribute read returns the same DataFrame object for a name, so a plan
    that uses a table twice shares one scan definition (Spark may still reuse
    the exchange when both branches shuffle it alike).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]
