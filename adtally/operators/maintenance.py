"""Table maintenance: deduplication, retention and compaction of facts and rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.schemas import FACT_COLUMNS


def dedup_facts(facts: DataFrame) -> DataFrame:
    """One row per distinct non-empty event_id, plus every row whose id is ''.

    Rows with an empty id are never merged, so they bypass the shuffle; the
    rest are deduplicated on the id with a map-side first pass, so even an id
    repeated many times moves only one row per map task.
    """
    blank = facts.where(F.col("event_id") == F.lit(""))
    keyed = facts.where(F.col("event_id") != F.lit("")).dropDuplicates(["event_id"])
    return keyed.unionByName(blank).select(*FACT_COLUMNS)


def retention_floor(as_of, keep_days: int) -> dt.date:
    """Last day that expires: rows on or before it are dropped."""
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of - dt.timedelta(days=keep_days)


def compaction_layout(facts: DataFrame, rows_per_file: int) -> DataFrame:
    """Facts arranged so that each file holds about `rows_per_file` rows of a narrow range of days and campaigns.

    One range shuffle does it: a busy day is split by campaign, and a busy
    campaign by event type and by the rows' places in the scan, which a
    repeated task finds again.
    """
    files = max(1, -(-facts.count() // rows_per_file))
    order = ("event_date", "campaign_id", "event_type", "_place")
    return (facts.withColumn("_place", F.monotonically_increasing_id())
            .repartitionByRange(files, *order).sortWithinPartitions(*order).select(*FACT_COLUMNS))
