"""Landing rules: decode keyed event messages, validate them and flatten
valid ones into fact rows.

A short chain of projections over the messages parses each payload once and
adds a `reject_reason` (the first failing rule) and the 21 fact columns.  Facts and
rejects are then split with a generator rather than a filter, so the
optimizer cannot copy the whole classification into a pushed-down
predicate.  The same projection serves the batch job, the streaming job and
the intake backfill.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions import eventtime, jsontext, numbers
from adtally.functions.rounding import round_exact
from adtally.schemas import DIMENSIONS, EVENT_TYPES, FACT_COLUMNS, PRICES, STAMPED_FIELDS

_J = "_payload_json"
_W = "_payload_text"
# Fields that land as text whatever their JSON type.
_TEXTS = ("event_id", "campaign_id", *DIMENSIONS)


def _parsed(messages: DataFrame, payload: str) -> DataFrame:
    return messages.withColumn(_J, jsontext.parse_object(F.col(payload), STAMPED_FIELDS))


def _value(name: str) -> Column:
    return F.col(_J)[name]


def _text(name: str) -> Column:
    return jsontext.text_of(_value(name))


def time_status(obj: Column) -> Column:
    """'defaulted' when the time is absent, null or not a string; 'bad' when the
    string is malformed or names no real instant; else 'given'."""
    return (
        F.when(~obj, F.lit(None).cast("string"))
        .when(~jsontext.is_string(_value("timestamp")), F.lit("defaulted"))
        .when(eventtime.parse_iso(_text("timestamp")).isNull(), F.lit("bad"))
        .otherwise(F.lit("given"))
    )


def _taken(name: str) -> Column:
    """A field's text as taken by the second projection of `classify`."""
    return F.col(f"_t_{name}")


def classify(messages: DataFrame, ingest_time, payload: str = "payload", ingest_column: str | None = None) -> DataFrame:
    """Input columns plus `reject_reason` and `_fact`, the fact row of a valid message.

    With `ingest_column`, that column has each message's ingest time.

    A chain of projections: parse once; take each field's text once; then apply
    the rules.  Each step's values are reused, not re-derived, by the next.  A
    payload is only parsed again if an id or a dimension is neither a string nor
    null, as such values land as their JSON text.
    """
    keep = tuple(messages.columns)
    if isinstance(ingest_time, Column):
        steps = _classify_steps(keep, payload, ingest_time)
    else:
        steps = _cached_steps(keep, payload, str(ingest_time), ingest_column)
    d = messages
    for step in steps:
        d = d.select(*step)
    return d


@functools.lru_cache(maxsize=64)
def _cached_steps(keep: tuple, payload: str, ingest_time: str, ingest_column: str | None):
    # Unresolved column expressions can be reused by every DataFrame with
    # these columns, so a stream builds them once rather than every trigger.
    return _classify_steps(keep, payload, F.col(ingest_column) if ingest_column else ingest_time)


def _classify_steps(keep: tuple, payload: str, ingest_time) -> list[list[Column]]:
    ingest = eventtime.as_timestamp(ingest_time)
    keep_cols = [F.col(c) for c in keep]
    parsed = jsontext.parse_object(F.col(payload), STAMPED_FIELDS)
    step1 = keep_cols + [parsed.alias(_J)]
    plain = F.lit(True)
    for name in _TEXTS:
        plain = plain & (_value(name).isNull() | jsontext.kind(_value(name)).isin("STRING", "VOID"))
    again = keep_cols + [F.col(_J), F.when(~plain, jsontext.fields_as_written(F.col(payload), _TEXTS)).alias(_W)]
    obj = jsontext.is_object(F.col(payload), F.col(_J))
    texts = [(F.coalesce(jsontext.written(F.col(_W)[n]), _text(n)) if n in _TEXTS else _text(n)).alias(f"_t_{n}")
             for n in STAMPED_FIELDS if n != "timestamp"]
    step2 = keep_cols + [obj.alias("_obj"), *texts,
                         F.when(obj, jsontext.is_string(_value("timestamp"))).alias("_ts_is_str"),
                         F.when(obj, _text("timestamp")).alias("_ts_text")]
    text_cols = [F.col(f"_t_{n}") for n in STAMPED_FIELDS if n != "timestamp"]
    step3 = keep_cols + [F.col("_obj"), *text_cols, F.col("_ts_text"),
                         F.when(F.col("_ts_is_str"), eventtime.parse_iso(F.col("_ts_text"))).alias("_ts"),
                         *[numbers.price_value(F.col(f"_t_{n}")).alias(f"_p_{n}") for n in PRICES],
                         F.col("_ts_is_str")]
    obj = F.col("_obj")
    etype, campaign = _taken("event_type"), _taken("campaign_id")
    status = (
        F.when(~obj, F.lit(None).cast("string"))
        .when(~F.col("_ts_is_str"), F.lit("defaulted"))
        .when(F.col("_ts").isNull(), F.lit("bad"))
        .otherwise(F.lit("given"))
    )
    bad_price = F.lit(False)
    for name in PRICES:
        bad_price = bad_price | (F.col(f"_p_{name}").isNull())
    reason = (
        F.when(~obj, F.lit("malformed_json"))
        .when(etype.isNull() | ~etype.isin(*EVENT_TYPES), F.lit("unknown_event_type"))
        .when(campaign.isNull() | (campaign == F.lit("")), F.lit("missing_campaign_id"))
        .when(status == F.lit("bad"), F.lit("bad_timestamp"))
        .when(bad_price, F.lit("bad_number"))
    )
    given = status == F.lit("given")
    is_win = etype == F.lit("win")
    clearing = F.col("_p_clearing_price_cpm")
    fact = {
        "event_id": F.coalesce(_taken("event_id"), F.lit("")),
        "event_type": etype,
        "event_time": F.when(given, F.col("_ts")).otherwise(ingest),
        "event_date": F.when(given, eventtime.date_as_written(F.col("_ts_text"))).otherwise(eventtime.utc_date(ingest)),
        "campaign_id": campaign,
    }
    for name in DIMENSIONS:
        fact[name] = F.coalesce(_taken(name), F.lit(""))
    fact["bid_price_cpm"] = F.col("_p_bid_price_cpm")
    fact["clearing_price_cpm"] = clearing
    fact["revenue_usd"] = F.when(is_win, round_exact(clearing / F.lit(1000.0), 6)).otherwise(F.lit(0.0))
    fact["conversion_value_usd"] = F.col("_p_conversion_value_usd")
    fact["is_impression"] = (etype == F.lit("impression")).cast("int")
    fact["is_click"] = (etype == F.lit("click")).cast("int")
    fact["is_win"] = is_win.cast("int")
    fact["is_conversion"] = (etype == F.lit("conversion")).cast("int")
    fact_struct = F.struct(*[fact[c].alias(c) for c in FACT_COLUMNS])
    step4 = keep_cols + [reason.alias("reject_reason"), F.when(reason.isNull(), fact_struct).alias("_fact")]
    return [step1, again, step2, step3, step4]


def slim(classified: DataFrame, keep=("message_id", "payload")) -> DataFrame:
    """Only `reject_reason`, `_fact` and, for rejected rows, the kept input columns."""
    rejected = F.col("reject_reason").isNotNull()
    return classified.select(
        "reject_reason", "_fact",
        *[F.when(rejected, F.col(c)).alias(c) for c in keep])


def _keep_present(struct_col: Column) -> Column:
    # A 0-or-1 element array: `inline` emits the row only when it is present.
    return F.inline(F.filter(F.array(struct_col), lambda x: x.isNotNull()))


def rows_where(df: DataFrame, condition: Column, *cols: Column) -> DataFrame:
    """`df.where(condition).select(*cols)` as a generator.

    A filter over classified rows would be pushed below the projections that
    compute them and evaluate the whole classification a second time; a
    generator keeps one evaluation per row.
    """
    return df.select(_keep_present(F.when(condition, F.struct(*cols))))


def facts_of(classified: DataFrame) -> DataFrame:
    """Valid rows as fact rows, in table order."""
    return classified.select(_keep_present(F.col("_fact")))


def rejects_of(classified: DataFrame, keep=("message_id", "payload")) -> DataFrame:
    """Rejected rows with the kept input columns and the first failing rule."""
    cols = [F.col(c).alias(c) for c in keep] + [F.col("reject_reason")]
    rejected = F.when(F.col("reject_reason").isNotNull(), F.struct(*cols))
    return classified.select(_keep_present(rejected))


def normalize_time(messages: DataFrame, ingest_time) -> DataFrame:
    """Per JSON-object message: time_status, event_time and event_date."""
    ingest = eventtime.as_timestamp(ingest_time)
    d = _parsed(messages, "payload")
    obj = jsontext.is_object(F.col("payload"), F.col(_J))
    status = time_status(obj)
    ts_text = _text("timestamp")
    row = F.struct(
        F.col("message_id").alias("message_id"),
        status.alias("time_status"),
        F.when(status == F.lit("given"), eventtime.parse_iso(ts_text))
        .when(status == F.lit("defaulted"), ingest).alias("event_time"),
        F.when(status == F.lit("given"), eventtime.date_as_written(ts_text))
        .when(status == F.lit("defaulted"), eventtime.utc_date(ingest)).alias("event_date"),
    )
    return d.select(_keep_present(F.when(obj, row)))


def decoded_payloads(messages: DataFrame) -> DataFrame:
    """message_id, is_object and the fifteen fields as text, everything but strings as written."""
    d = _parsed(messages, "payload")
    obj = jsontext.is_object(F.col("payload"), F.col(_J))
    d = d.select("message_id", "payload", obj.alias("is_object"))
    fields = jsontext.fields_as_written(F.col("payload"), STAMPED_FIELDS)
    d = d.select("message_id", "is_object", F.when(F.col("is_object"), fields).alias(_W))
    return d.select("message_id", "is_object", *(jsontext.written(F.col(_W)[n]).alias(n) for n in STAMPED_FIELDS))
