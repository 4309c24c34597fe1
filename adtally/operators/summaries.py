"""Daily summaries that can be merged, so that any span of days is answered without its events.

Counts of different users can't be added up over days, nor can percentiles.  A
day's sketch can be merged with those of other days instead: it has a bounded
size, however many events the day had, and a known error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 %, so 5 % are six standard errors.
REACH_PRECISION = 14
# Rank error below 0.3 % with 99 % confidence; exact up to this many prices.
PRICE_PRECISION = 2000
PERCENTILES = (10, 25, 50, 75, 90)


def reach_summaries(facts: DataFrame) -> DataFrame:
    """One sketch of the users with an impression per event_date and campaign_id."""
    return (facts.where("event_type = 'impression' and user_id <> ''").groupBy("event_date", "campaign_id")
            .agg(F.hll_sketch_agg("user_id", F.lit(REACH_PRECISION)).alias("users")))


def _reach(union: Column) -> Column:
    return F.hll_sketch_estimate(union).cast("double")


def reach_between(summaries: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Different users per campaign over any span of days, both ends included: campaign_id, reach."""
    if date_from is not None:
        summaries = summaries.where(F.col("event_date") >= F.lit(date_from))
    if date_to is not None:
        summaries = summaries.where(F.col("event_date") <= F.lit(date_to))
    return summaries.groupBy("campaign_id").agg(_reach(F.hll_union_agg("users")).alias("reach"))


def rolling_reach(summaries: DataFrame) -> DataFrame:
    """Different users per campaign on each day, and on the 7, 30 and all days that end with it.

    A campaign has one summary a day, so its window stays small however many
    users it has.
    """
    days = Window.partitionBy("campaign_id").orderBy(F.unix_date("event_date"))

    def last(n: int | None) -> Column:
        frame = days.rangeBetween(Window.unboundedPreceding if n is None else 1 - n, 0)
        return _reach(F.hll_union_agg("users").over(frame))

    return summaries.select("campaign_id", "event_date", _reach(F.col("users")).alias("reach_1d"), last(7).alias("reach_7d"),
                            last(30).alias("reach_30d"), last(None).alias("reach_total"))


def price_summaries(facts: DataFrame) -> DataFrame:
    """Number, extremes and a sketch of the clearing prices of wins per event_date and publisher_domain.

    A price of 0 stands for none.  Negative prices and repeated rows count.
    """
    price = F.col("clearing_price_cpm")
    priced = (F.col("event_type") == "win") & (F.abs(price) < float("inf")) & ~F.isnan(price) & (price != 0)
    return (facts.where(priced).groupBy("event_date", "publisher_domain")
            .agg(F.count("*").alias("wins"), F.min(price).alias("min_cpm"), F.max(price).alias("max_cpm"),
                 F.kll_sketch_agg_double(price, PRICE_PRECISION).alias("prices")))


def price_percentiles(summaries: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Wins and the spread of clearing prices per publisher, over all days or a span of them."""
    if date_from is not None:
        summaries = summaries.where(F.col("event_date") >= F.lit(date_from))
    if date_to is not None:
        summaries = summaries.where(F.col("event_date") <= F.lit(date_to))
    merged = summaries.groupBy("publisher_domain").agg(
        F.sum("wins").alias("wins"), F.min("min_cpm").alias("min_cpm"), F.max("max_cpm").alias("max_cpm"),
        F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select("publisher_domain", "wins", "min_cpm",
                         *(F.kll_sketch_get_quantile_double("prices", F.lit(p / 100)).alias(f"p{p}_cpm") for p in PERCENTILES),
                         "max_cpm")
