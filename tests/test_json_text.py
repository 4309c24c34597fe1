"""Payload values come back as text exactly as they were written.  All payloads are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from adtally.functions import jsontext
from adtally.operators import landing

CASES = [
    ('{"bid_price_cpm":1.50,"x":{"bid_price_cpm":1.5}}', "bid_price_cpm", "1.50"),
    ('{"x": {"bid_price_cpm": 1.5}, "bid_price_cpm": 2.0}', "bid_price_cpm", "2.0"),
    ('{"bid_price_cpm": 2, "bid_price_cpm": 3.00}', "bid_price_cpm", "3.00"),
    ('{"bid_price_cpm": 3.00, "bid_price_cpm": null}', "bid_price_cpm", None),
    ('{"bid_price_cpm": -1E+3 }', "bid_price_cpm", "-1E+3"),
    ('{"bid_price_cpm": 123456789012345678901234567890.10}', "bid_price_cpm", "123456789012345678901234567890.10"),
    ('{"geo_country": {"z": 1.0, "a": [1.50, "1.50", -0.0, true, null]}}', "geo_country", '{"z":1.0,"a":[1.50,"1.50",-0.0,true,null]}'),
    ('{"geo_country": {"b": 1, "b": 2.0}}', "geo_country", '{"b":1,"b":2.0}'),
    ('{"geo_country": "say \\"-1.50\\" \\\\", "bid_price_cpm": 7.0}', "geo_country", 'say "-1.50" \\'),
    ('{"k-1": "a", "geo_country": 1.50}', "geo_country", "1.50"),
    ('{"geo_country": false}', "geo_country", "false"),
]


@pytest.mark.parametrize("payload, name, want", CASES)
def test_decoded_as_written(spark, payload, name, want):
    row = landing.decoded_payloads(spark.createDataFrame([(1, payload)], "message_id long, payload string")).first()
    assert row.is_object and row[name] == want


def test_numbers_in_a_dimension_land_as_written(spark):
    event = '{"event_type": "click", "campaign_id": %s, "geo_country": %s, "event_id": "e", "bid_price_cpm": 1.50}'
    rows = [(1, event % ('"c"', "1.50")), (2, event % ("10.0", '{"b": 2.0, "a": 1}')), (3, event % ('"c"', '"x"')), (4, event % ('"c"', "null"))]
    facts = landing.facts_of(landing.classify(spark.createDataFrame(rows, "message_id long, payload string"), "2026-04-01T00:00:00Z"))
    assert [(r.campaign_id, r.geo_country, r.bid_price_cpm) for r in facts.collect()] == [
        ("c", "1.50", 1.5), ("10.0", '{"b":2.0,"a":1}', 1.5), ("c", "x", 1.5), ("c", "", 1.5)]


def _value(rng, depth):
    """A random JSON value as compact text."""
    kind = rng.randrange(7 if depth < 3 else 5)
    if kind < 2:
        return rng.choice(["0", "-0", "1.50", "10", "2e5", "-3.25E-7", "0.000", "99999999999999999999"])
    if kind < 4:
        return json.dumps("".join(rng.choices('ab1-"\\ \n:{}[],é', k=rng.randrange(8))), ensure_ascii=False)
    if kind == 4:
        return rng.choice(["true", "false", "null"])
    items = [_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    if kind == 5:
        return "[" + ",".join(items) + "]"
    return "{" + ",".join(f'"{rng.choice("abc1")}":{item}' for item in items) + "}"


def test_random_values_come_back_as_written(spark):
    rng = random.Random(5)
    values = [_value(rng, 0) for _ in range(600)]
    rows = [(i, '{"other": %s, "v" : %s}' % (_value(rng, 1), v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i long, t string").select("i", jsontext.fields_as_written(F.col("t"), ["v"]).alias("w"))
    got = {r.i: r.v for r in df.select("i", jsontext.written(F.col("w")["v"]).alias("v")).collect()}
    for i, value in enumerate(values):
        assert got[i] == (json.loads(value) if value[0] == '"' else None if value == "null" else value)


def test_long_payloads(spark):
    text = "\\n" * 50_000 + "1" * 50_000
    payload = json.dumps({"user_id": "u" * 100_000, "x": [1.5] * 20_000}) [:-1] + f', "geo_country": "{text}", "bid_price_cpm": 1.0}}'
    row = landing.decoded_payloads(spark.createDataFrame([(1, payload)], "message_id long, payload string")).first()
    assert row.bid_price_cpm == "1.0" and len(row.geo_country) == 100_000 and len(row.user_id) == 100_000
