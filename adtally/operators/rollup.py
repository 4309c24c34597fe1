"""Daily per-campaign rollup: additive partial sums keyed by (event_date, campaign_id).

Counts are sums of the four 0/1 flags; spend is the exact decimal sum of
`revenue_usd`, each value taken as its nearest 6-place decimal.  Because the
sums are additive, partial rows for the same key can be appended by any
number of loads and re-summed on read; the hash aggregate combines
map-side, so a hot campaign never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.rounding import to_cents6
from adtally.schemas import MEASURES, ROLLUP_COLUMNS, SPEND


def _measures_from_facts() -> list[Column]:
    return [
        F.sum("is_impression").cast("bigint").alias("impressions"),
        F.sum("is_click").cast("bigint").alias("clicks"),
        F.sum("is_win").cast("bigint").alias("wins"),
        F.sum("is_conversion").cast("bigint").alias("conversions"),
        F.sum(to_cents6(F.col("revenue_usd"))).cast(SPEND).alias("spend_usd"),
    ]


def _measures_from_rollup() -> list[Column]:
    return [F.sum(m).cast(SPEND if m == "spend_usd" else "bigint").alias(m) for m in MEASURES]


def daily_from_facts(facts: DataFrame) -> DataFrame:
    """One rollup row per (event_date, campaign_id) present in the facts."""
    return facts.groupBy("event_date", "campaign_id").agg(*_measures_from_facts()).select(*ROLLUP_COLUMNS)


def merge_partials(rollup: DataFrame) -> DataFrame:
    """Fold partial rollup rows into one row per (event_date, campaign_id)."""
    return rollup.groupBy("event_date", "campaign_id").agg(*_measures_from_rollup()).select(*ROLLUP_COLUMNS)


def totals_from_facts(facts: DataFrame, keys=("campaign_id",), more=()) -> DataFrame:
    """The five measures, and any further aggregates, per key."""
    return facts.groupBy(*keys).agg(*_measures_from_facts(), *more)


def totals_from_rollup(rollup: DataFrame, keys=("campaign_id",)) -> DataFrame:
    return rollup.groupBy(*keys).agg(*_measures_from_rollup())
