"""Inputs at the edges of what the jobs accept.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from adtally.functions import eventtime
from adtally.functions.rounding import round_exact
from adtally.plans import jobs
from adtally.schemas import MESSAGES
from adtally.sources import tables

UTC = dt.timezone.utc


def event(**fields):
    return json.dumps({"event_type": "impression", "campaign_id": "c1", "timestamp": "2026-03-02T10:00:00Z", **fields})


def messages(spark, rows):
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    return spark.createDataFrame([(i, "c1", payload, 0, i, at) for i, payload in rows], MESSAGES)


def test_offsets_up_to_a_day_and_trailing_line_breaks(spark):
    texts = ["2026-03-02T10:00:00+23:59", "2026-03-02T10:00:00-18:01", "2026-03-02T10:00:00.25+05:30",
             "2026-03-02T10:00:00Z\n", "2026-03-02T10:00:00+24:00", "2026-02-30T10:00:00Z"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r.u for r in df.select("i", F.unix_micros(eventtime.parse_iso(F.col("t"))).alias("u")).orderBy("i").collect()]
    want = [int(dt.datetime.fromisoformat(t).timestamp() * 1_000_000) for t in texts[:3]]
    assert got == [*want, None, None, None]


def test_large_values_round_like_small_ones(spark):
    rng = random.Random(3)
    values = [rng.choice([-1, 1]) * rng.random() * 10**rng.randint(0, 15) for _ in range(20_000)]
    df = spark.createDataFrame(list(enumerate(values)), "i int, x double")
    for places in (4, 6):
        got = [r.r for r in df.select("i", round_exact(F.col("x"), places).alias("r")).orderBy("i").collect()]
        assert got == [round(v, places) for v in values]
