"""Reports on audiences, delivery, attribution and late data, from facts or messages.

Every report combines rows map-side before it shuffles, so a campaign, user or
event id that holds a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.rounding import round_exact
from adtally.operators import landing
from adtally.operators.rollup import totals_from_facts
from adtally.plans.reports import with_kpis
from adtally.schemas import MEASURES, REPORT_COLUMNS, SPEND

BREAKDOWN = ("line_item_id", "creative_id", "publisher_domain", "placement_type", "device_type", "geo_country")

CUBE = ("line_item_id", "placement_type", "device_type", "geo_country")


def _conversion_value() -> Column:
    """Exact sum of the values of conversions, each as its nearest 6-place decimal."""
    value = F.when(F.col("event_type") == "conversion", round_exact(F.col("conversion_value_usd"), 6).cast(SPEND))
    return F.coalesce(F.sum(value), F.lit(0)).cast(SPEND).alias("conversion_value_usd")


def reach_frequency(facts: DataFrame) -> DataFrame:
    """How many different users saw each campaign once, twice and so on.

    Copies of an event id count once; rows without an id all count.
    """
    seen = (facts.where("event_type = 'impression' and user_id <> ''")
            .groupBy("campaign_id", "user_id", "event_id").agg(F.count("*").alias("copies")))
    times = F.sum(F.when(F.col("event_id") == "", F.col("copies")).otherwise(1))
    return (seen.groupBy("campaign_id", "user_id").agg(times.alias("frequency"))
            .groupBy("campaign_id", "frequency").agg(F.count("*").alias("users")))


def delivery_breakdown(facts: DataFrame) -> DataFrame:
    """The KPI report of every campaign by each value of six dimensions, with video counts and conversion value."""
    pairs = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in BREAKDOWN))
    rows = facts.select("campaign_id", "event_type", "revenue_usd", "conversion_value_usd",
                        "is_impression", "is_click", "is_win", "is_conversion", F.inline(pairs))
    keys = ("campaign_id", "dimension", "value")
    more = (F.count_if(F.col("event_type") == "video_start").alias("video_starts"),
            F.count_if(F.col("event_type") == "video_complete").alias("video_completes"), _conversion_value())
    names = ("video_starts", "video_completes", "conversion_value_usd")
    return with_kpis(totals_from_facts(rows, keys, more), keys + names).select(*keys, *REPORT_COLUMNS[1:], *names)


def delivery_cube(facts: DataFrame) -> DataFrame:
    """Totals of each campaign for every combination of four dimensions, from none to all.

    `dimensions` names the combination; a dimension outside it holds ''.  Facts
    are first summed to the finest combination, so only its rows are multiplied.
    """
    finest = totals_from_facts(facts, ("campaign_id", *CUBE))
    sets = [["campaign_id", *some] for n in range(len(CUBE) + 1) for some in combinations(CUBE, n)]
    inside = [F.grouping(name) == 0 for name in CUBE]
    return (finest.groupingSets([[F.col(c) for c in some] for some in sets], "campaign_id", *CUBE)
            .agg(F.concat_ws(",", *(F.when(given, F.lit(name)) for name, given in zip(CUBE, inside, strict=True))).alias("dimensions"),
                 *(F.sum(m).cast(finest.schema[m].dataType).alias(m) for m in MEASURES))
            .select("campaign_id", "dimensions", *(F.coalesce(name, F.lit("")).alias(name) for name in CUBE), *MEASURES))


def top_creatives(facts: DataFrame, top: int = 10) -> DataFrame:
    """The `top` creatives with the most clicks in each campaign, ties by creative_id."""
    clicks = (facts.where("event_type = 'click' and creative_id <> ''").groupBy("campaign_id", "creative_id")
              .agg(F.count("*").alias("clicks")))
    position = F.row_number().over(Window.partitionBy("campaign_id").orderBy(F.desc("clicks"), "creative_id"))
    return (clicks.withColumn("position", position).where(F.col("position") <= top)
            .select("campaign_id", "position", "creative_id", "clicks"))


def audience_overlap(facts: DataFrame) -> DataFrame:
    """Users with an impression that each pair of campaigns shares, and their share of the smaller audience.

    Users who saw the same campaigns are counted together before any pair is made.
    """
    seen = facts.where("event_type = 'impression' and user_id <> ''").select("campaign_id", "user_id").distinct()
    groups = (seen.groupBy("user_id").agg(F.sort_array(F.collect_list("campaign_id")).alias("campaigns"))
              .groupBy("campaigns").agg(F.count("*").alias("users")))
    sizes = groups.select(F.explode("campaigns").alias("campaign"), "users").groupBy("campaign").agg(F.sum("users").alias("size"))
    pairs = (groups.where(F.size("campaigns") > 1).select("campaigns", "users", F.posexplode("campaigns").alias("place", "campaign_a"))
             .select("campaign_a", F.explode(F.expr("slice(campaigns, place + 2, size(campaigns))")).alias("campaign_b"), "users")
             .groupBy("campaign_a", "campaign_b").agg(F.sum("users").alias("shared_users")))
    a = sizes.select(F.col("campaign").alias("campaign_a"), F.col("size").alias("users_a"))
    b = sizes.select(F.col("campaign").alias("campaign_b"), F.col("size").alias("users_b"))
    return (pairs.join(a, "campaign_a").join(b, "campaign_b")
            .select("campaign_a", "campaign_b", "users_a", "users_b", "shared_users",
                    (F.col("shared_users") / F.least("users_a", "users_b")).alias("overlap")))


def conversion_attribution(facts: DataFrame) -> DataFrame:
    """Conversions and their value per creative, each credited to its user's last click on the campaign.

    Rows are first combined to one per campaign, user and moment.  The last
    click is then looked up within each day, and carried over from earlier days
    only through one row per day, so that even a user with very many events is
    spread over tasks.  Users without an id have no clicks to credit.
    """
    click, conversion = F.col("event_type") == "click", F.col("event_type") == "conversion"
    sums = (F.count_if(conversion).alias("conversions"), _conversion_value())
    user, day = ("campaign_id", "user_id"), F.to_date("event_time").alias("day")
    moments = (facts.where((click | conversion) & (F.col("user_id") != ""))
               .groupBy(*user, day, "event_time").agg(F.min(F.when(click, F.col("creative_id"))).alias("clicked"), *sums))
    last_of_day = moments.groupBy(*user, "day").agg(
        F.max_by("clicked", F.when(F.col("clicked").isNotNull(), F.col("event_time"))).alias("clicked"))
    before = Window.partitionBy(*user).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_day.select(*user, "day", F.last("clicked", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy(*user, "day").orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    credited = (moments.withColumn("clicked", F.last("clicked", ignorenulls=True).over(so_far))
                .where("conversions > 0").join(carried, [*user, "day"])
                .select("campaign_id", F.coalesce("clicked", "carried").alias("clicked"), "conversions", "conversion_value_usd"))
    unknown = (facts.where(conversion & (F.col("user_id") == "")).groupBy("campaign_id").agg(*sums)
               .select("campaign_id", F.lit(None).cast("string").alias("clicked"), "conversions", "conversion_value_usd"))
    return (credited.union(unknown)
            .groupBy("campaign_id", F.coalesce("clicked", F.lit("")).alias("creative_id"),
                     F.col("clicked").isNotNull().alias("credited"))
            .agg(F.sum("conversions").alias("conversions"),
                 F.sum("conversion_value_usd").cast(SPEND).alias("conversion_value_usd")))


def late_restatements(messages: DataFrame, ingest_time) -> DataFrame:
    """Totals of past campaign days before and after each day on which late events changed them."""
    classified = landing.classify(messages.select("payload", "published_at"), ingest_time)
    facts = landing.rows_where(classified, F.col("_fact").isNotNull(),
                               F.to_date("published_at").alias("arrival_date"), F.col("_fact")).select("arrival_date", "_fact.*")
    arrived = totals_from_facts(facts, ("arrival_date", "event_date", "campaign_id"))
    # One row per arrival day of a campaign's day.
    so_far = (Window.partitionBy("event_date", "campaign_id").orderBy("arrival_date")
              .rowsBetween(Window.unboundedPreceding, 0))
    changes = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast(SPEND).alias("change"),
                                 F.sum(F.col(m).cast(SPEND)).over(so_far).cast(SPEND).alias("value_after")) for m in MEASURES))
    return (arrived.select("arrival_date", "event_date", "campaign_id", changes.alias("changes"))
            .where("arrival_date > event_date")
            .select("arrival_date", "event_date", "campaign_id", F.inline("changes")).where("change <> 0")
            .select("arrival_date", "event_date", "campaign_id", "measure",
                    (F.col("value_after") - F.col("change")).cast(SPEND).alias("value_before"), "value_after"))
