"""Input parallelism for inputs of few files."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Tasks to deal each input to before it is parsed; not set by default.
SETTING = "spark.adtally.inputTasks"


def spread(df: DataFrame) -> DataFrame:
    """The rows dealt to as many tasks as `spark.adtally.inputTasks` says, or as they are if it isn't set.

    Inputs of many files already split into enough tasks.  The setting helps
    where all rows sit in one or two files, at the price of a shuffle.
    """
    tasks = df.sparkSession.conf.get(SETTING, None)
    return df.repartition(int(tasks)) if tasks else df
