"""Data-quality monitors over landing results and stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions import jsontext
from adtally.operators.landing import rows_where
from adtally.operators.rollup import daily_from_facts, merge_partials
from adtally.schemas import MEASURES, PRICES, SPEND, STAMPED_FIELDS


def reject_reason_counts(classified: DataFrame) -> DataFrame:
    """Rejected messages per (UTC publication day, first failing rule)."""
    rejected = rows_where(classified, F.col("reject_reason").isNotNull(),
                          F.to_date("published_at").alias("published_date"), F.col("reject_reason"))
    return rejected.groupBy("published_date", "reject_reason").agg(F.count(F.lit(1)).alias("n_messages"))


def late_arrival_counts(classified: DataFrame) -> DataFrame:
    """Valid events that arrived on a later UTC day than their event_date."""
    arrival = F.to_date("published_at")
    event_date = F.col("_fact.event_date")
    landed = rows_where(classified, F.col("_fact").isNotNull() & (event_date < arrival),
                        arrival.alias("arrival_date"), event_date.alias("event_date"))
    return (landed.groupBy("arrival_date", "event_date")
            .agg(F.count(F.lit(1)).alias("events"))
            .select("arrival_date", "event_date",
                    F.datediff("arrival_date", "event_date").cast("int").alias("days_late"), "events"))


def reconcile(facts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every (day, campaign, measure) where the facts and the rollup disagree.

    Both sides are first reduced to one row per key, so the full outer join
    works on two aggregates already partitioned by the same key.
    """
    f = daily_from_facts(facts)
    r = merge_partials(rollup)
    keys = ["event_date", "campaign_id"]
    joined = f.alias("f").join(r.alias("r"), keys, "full_outer")
    pairs = [F.struct(F.lit(m).alias("measure"),
                      F.coalesce(F.col(f"f.{m}").cast(SPEND), F.lit(0).cast(SPEND)).alias("facts_value"),
                      F.coalesce(F.col(f"r.{m}").cast(SPEND), F.lit(0).cast(SPEND)).alias("rollup_value"))
             for m in MEASURES]
    return (joined.select(*keys, F.inline(F.array(*pairs)))
            .where(F.col("facts_value") != F.col("rollup_value")))


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Which top-level fields and value types producers sent on each UTC publication day.

    Only payloads that are one JSON object count.  An event field that a
    payload lacks counts as `absent`.  `expected` tells whether the event
    schema foresees the type: text fields as strings, prices as numbers or null.
    """
    def json_type(value: Column) -> Column:
        kind = jsontext.kind(value)
        return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
                .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))

    options = {k: v for k, v in jsontext.STRICT_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    fields = F.from_json("payload", T.MapType(T.StringType(), T.VariantType()), options)
    sent = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    lacking = F.transform(F.array_except(F.array(*map(F.lit, STAMPED_FIELDS)), F.map_keys("fields")),
                          lambda name: F.struct(name.alias("field"), F.lit("absent").alias("json_type")))
    objects = (messages.select("message_id", "published_at", "payload", jsontext.parse_object(F.col("payload"), ["event_id"]).alias("json"))
               .select("message_id", "published_at", F.when(jsontext.is_object(F.col("payload"), F.col("json")), fields).alias("fields")))
    number = F.col("field").isin(*PRICES) & F.col("json_type").isin("number", "null")
    text = F.col("field").isin(*(f for f in STAMPED_FIELDS if f not in PRICES)) & (F.col("json_type") == "string")
    return (objects.select("message_id", F.to_date("published_at").alias("published_date"),
                           F.inline(F.array_distinct(F.concat(sent, lacking))))
            .groupBy("published_date", "field", "json_type")
            .agg(F.count("*").alias("messages"), F.min("message_id").alias("first_message_id"))
            .withColumn("expected", number | text))
