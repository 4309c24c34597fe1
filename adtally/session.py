"""Session settings and shared storage locations for adtally jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamps and dates, and
# JSON objects with repeated keys read as their last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    Outputs of jobs that are given no explicit location, and the state of
    streaming queries, live under this folder so that they survive the loss
    of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running jobs "
            "that write tables")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/adtally/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent writes at the same time; returns when all have ended, and raises if one failed."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for write in [pool.submit(inheritable_thread_target(spark)(w)) for w in writes]:
            write.result()
