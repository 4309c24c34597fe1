"""Landed events turned back into keyed messages, to be published and landed again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.operators.intake import keyed_partition
from adtally.schemas import STAMPED_FIELDS

HOUR = 3_600_000_000     # microseconds

REPLAYED = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("key_position", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
])


def written_time(event_time: Column, event_date: Column) -> Column:
    """The instant as ISO text whose date is `event_date`, if a whole-hour offset can make it so.

    Of the offsets that do, the one nearest zero is taken; UTC if none within 23 hours does.
    """
    at = F.unix_micros(event_time)
    midnight = F.unix_date(event_date).cast("long") * F.lit(24 * HOUR)
    early, late = midnight - at, at - (midnight + F.lit(24 * HOUR))
    hours = (F.when(early > 0, F.ceil(early / F.lit(HOUR)))
             .when(late >= 0, -F.floor(late / F.lit(HOUR)) - 1).otherwise(0).cast("long"))
    hours = F.when(F.abs(hours) <= 23, hours).otherwise(0)
    local = F.timestamp_micros(at + hours * F.lit(HOUR))
    text = F.when(F.pmod(at, F.lit(1_000_000)) == 0, F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
        F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    sign = F.when(hours < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(text, sign, F.lpad(F.abs(hours).cast("string"), 2, "0"), F.lit(":00"))


def keyed_messages(facts: DataFrame) -> DataFrame:
    """One message per fact: msg_key (the campaign), key_position, payload and topic_partition.

    A campaign's messages are numbered by time and event id.  Numbers are
    counted within each day and start where the days before end, so a busy
    campaign is numbered by many tasks.
    """
    day = F.to_date("event_time")
    event = F.struct(*(F.col(n) if n != "timestamp" else written_time(F.col("event_time"), F.col("event_date")).alias(n)
                       for n in STAMPED_FIELDS))
    rows = facts.select(F.col("campaign_id").alias("msg_key"), day.alias("day"), "event_time", "event_id",
                        F.to_json(event).alias("payload"))
    days = facts.groupBy(F.col("campaign_id").alias("msg_key"), day.alias("day")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("msg_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("msg_key", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("msg_key", "day").orderBy("event_time", "event_id"))
    return (rows.withColumn("place", place).join(starts, ["msg_key", "day"])
            .select("msg_key", (F.col("start") + F.col("place") - 1).alias("key_position"), "payload",
                    keyed_partition(F.col("msg_key")).alias("topic_partition")))


def publish(messages: DataFrame, topic_dir: str) -> None:
    """Write keyed messages by topic partition, each key's in the order of their positions.

    Ranges of a busy key go to several tasks; part files are numbered in range order.
    """
    order = ("topic_partition", "msg_key", "key_position")
    (messages.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode("errorifexists").partitionBy("topic_partition").parquet(topic_dir))
