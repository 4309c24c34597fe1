"""How the work of a trigger is dealt to tasks.

A trigger is small by design and its cost is mostly that of its tasks and
jobs, so it gets as many tasks as there are cores and no more.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.spread import SETTING

PARTITIONS = "spark.sql.shuffle.partitions"
# Adaptive execution merges shuffled data into tasks of no less than this.
LEAST = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")


def trigger_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get(SETTING, None) or spark.sparkContext.defaultParallelism)


def spread_trigger(messages: DataFrame) -> DataFrame:
    """The messages dealt to all cores before they are parsed; a segment is one file, which a single task reads."""
    return messages.repartition(trigger_tasks(messages.sparkSession))


@contextmanager
def partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started within have at most one shuffle and state partition per core.

    A stream takes the session's settings over when it starts; the session
    itself gets its own back.  A checkpoint keeps the number of state
    partitions it began with, whatever the cores at a restart.
    """
    few = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    before = {name: spark.conf.get(name, None) for name in (PARTITIONS, LEAST[0])}
    try:
        spark.conf.set(PARTITIONS, few)
        spark.conf.set(*LEAST)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
