"""Typed readers and writers of the adtally tables.

Every reader passes a fixed schema, so nothing is inferred and an unwritten
table reads as an empty DataFrame of the right type.  Written tables are
laid out as `load_id=<load>/event_date=<day>/` (facts) or `load_id=<load>/`
(rollup partials, rejects), one load per landing run or streaming trigger.
A replayed trigger overwrites exactly its own load folder, so replays never
add rows, and filters on `event_date` still prune partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from adtally.schemas import FACT_COLUMNS, FACTS, MESSAGES, REJECTS, REQUESTS, ROLLUP, ROLLUP_COLUMNS

LOAD_ID = T.StructField("load_id", T.StringType())


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Keyed event messages: message_id, msg_key, payload, topic_partition, msg_offset, published_at."""
    return _read(spark, path, MESSAGES)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Logged intake requests: request_id, received_at, body."""
    return _read(spark, path, REQUESTS)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table in table order; a table never written reads empty."""
    schema = T.StructType(FACTS.fields + [LOAD_ID])
    return _read(spark, path, schema).select(*FACT_COLUMNS)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Rollup rows, partial or merged, in table order.

    A row without a campaign only marks a day that a rebuild left empty.
    """
    schema = T.StructType(ROLLUP.fields + [LOAD_ID])
    return _read(spark, path, schema).select(*ROLLUP_COLUMNS).where("campaign_id is not null")


def read_rollup_loads(spark: SparkSession, path: str) -> DataFrame:
    """Rollup partial rows with the `load_id` that wrote them."""
    schema = T.StructType(ROLLUP.fields + [LOAD_ID])
    return _read(spark, path, schema).select(*ROLLUP_COLUMNS, "load_id")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(REJECTS.fields + [LOAD_ID])
    return _read(spark, path, schema).select(*REJECTS.fieldNames())


def _replace_load(df: DataFrame, path: str, load_id: str, partition_by=()) -> None:
    """Write one load as `path/load_id=<id>/`, replacing that load's folder only.

    A load (a batch run or a streaming trigger) owns exactly one folder, so a
    retried load overwrites its own earlier attempt and nothing else, with a
    plain overwrite instead of per-partition dynamic overwrite.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/load_id={load_id}")


def write_facts(facts: DataFrame, path: str, load_id: str, tasks: int | None = None) -> None:
    """Write one load of facts by day, sorted like the table's scan key.

    Rebalance lets adaptive execution size the files: small late days are
    merged into few tasks and a busy day is split across several.  With `tasks`,
    the days are dealt to that many tasks instead, one file each: a small load
    spends its time on opening the files of its days, not on their rows.
    """
    out = facts.select(*FACT_COLUMNS)
    out = out.repartition(tasks, "event_date") if tasks else out.hint("rebalance", "event_date")
    out = out.sortWithinPartitions("event_date", "campaign_id", "event_type")
    _replace_load(out, path, load_id, ("event_date",))


def write_rollup(rollup: DataFrame, path: str, load_id: str) -> None:
    """Write one load of rollup partial rows, sorted by day and campaign.

    A load's partials are one row per (day, campaign) it touched, so they are
    kept together rather than split into a small file per day; Parquet
    statistics on the sorted `event_date` still skip row groups for date
    filters, and compaction writes the merged rollup partitioned by day.  The
    aggregation that made the rows has already gathered them in few tasks.
    """
    out = rollup.select(*ROLLUP_COLUMNS).sortWithinPartitions("event_date", "campaign_id")
    _replace_load(out, path, load_id)


def write_rejects(rejects: DataFrame, path: str, load_id: str) -> None:
    """Write one load of quarantined messages."""
    _replace_load(rejects.hint("rebalance"), path, load_id)


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Write a new table (or version) at a fresh path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
