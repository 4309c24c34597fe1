"""Fixed schemas shared by every reader, writer and job.

Schemas are declared once and passed to readers, so nothing is inferred.
"""

from pyspark.sql import types as T

# The six event types the intake and landing rules accept, case-sensitive.
EVENT_TYPES = ("impression", "click", "win", "conversion", "video_start", "video_complete")

# Text dimensions of an event; absent values land as ''.
DIMENSIONS = (
    "line_item_id", "creative_id", "advertiser_id", "publisher_domain",
    "placement_type", "device_type", "geo_country", "user_id",
)

# Monetary fields of an event; absent values land as 0.0.
PRICES = ("bid_price_cpm", "clearing_price_cpm", "conversion_value_usd")

# The fourteen fields of a submitted event, in publication order.
EVENT_FIELDS = (
    "event_type", "timestamp", "campaign_id", "line_item_id", "creative_id",
    "advertiser_id", "bid_price_cpm", "clearing_price_cpm", "publisher_domain",
    "placement_type", "device_type", "geo_country", "user_id", "conversion_value_usd",
)

# A stamped event carries its id as a fifteenth field.
STAMPED_FIELDS = EVENT_FIELDS + ("event_id",)

# Keyed messages on the event topic.
MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])

# Request batches as logged by the intake gateway.
REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# The fact table, in table order.
FACTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("line_item_id", T.StringType()),
    T.StructField("creative_id", T.StringType()),
    T.StructField("advertiser_id", T.StringType()),
    T.StructField("publisher_domain", T.StringType()),
    T.StructField("placement_type", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("geo_country", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("bid_price_cpm", T.DoubleType()),
    T.StructField("clearing_price_cpm", T.DoubleType()),
    T.StructField("revenue_usd", T.DoubleType()),
    T.StructField("conversion_value_usd", T.DoubleType()),
    T.StructField("is_impression", T.IntegerType()),
    T.StructField("is_click", T.IntegerType()),
    T.StructField("is_win", T.IntegerType()),
    T.StructField("is_conversion", T.IntegerType()),
])
FACT_COLUMNS = tuple(f.name for f in FACTS.fields)

# Exact money: spend is summed as decimals so totals do not depend on row order.
SPEND = T.DecimalType(28, 6)
REVENUE = T.DecimalType(20, 6)

# The daily per-campaign rollup; a key may have several partial rows.
ROLLUP = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("campaign_id", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("wins", T.LongType()),
    T.StructField("conversions", T.LongType()),
    T.StructField("spend_usd", SPEND),
])
ROLLUP_COLUMNS = tuple(f.name for f in ROLLUP.fields)
MEASURES = ("impressions", "clicks", "wins", "conversions", "spend_usd")

# The campaign KPI report.
REPORT_COLUMNS = (
    "campaign_id", "impressions", "clicks", "wins", "conversions",
    "spend_usd", "ctr", "cvr", "cpc_usd", "cpa_usd", "win_rate",
)

# Quarantined messages.
REJECTS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])

# Validation rules of the landing job, in the order they are checked.
REJECT_REASONS = ("malformed_json", "unknown_event_type", "missing_campaign_id", "bad_timestamp", "bad_number")
