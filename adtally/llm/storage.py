"""Input tables and intermediate results of the training-data jobs.

Intermediate results that are read more than once are written as Parquet to a
fresh folder under the shared folder named by `spark.checkpoint.dir`, so any
executor can be lost without losing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.session import new_run_dir


class Scratch:
    """A fresh shared folder for the intermediate tables of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._count = 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` once and return it as read back, with its lineage cut."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
