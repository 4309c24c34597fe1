"""Late restatements, replayed messages and topic order against plain Python.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from adtally.operators import replay
from adtally.plans import jobs
from adtally.schemas import MESSAGES
from adtally.sources import tables
from pyspark.sql import functions as F
from tests.conftest import data_dir

INGEST = dt.datetime.fromisoformat(jobs.DEFAULT_INGEST_TIME.replace("Z", "+00:00"))
FLAGS = {"impressions": "is_impression", "clicks": "is_click", "wins": "is_win", "conversions": "is_conversion",
         "spend_usd": "revenue_usd"}


def test_replayed_facts_keep_order_partition_and_day(spark, scratch_dir):
    folder = data_dir("odd")
    rows = sorted(jobs.landed_events(spark, folder).collect(), key=lambda r: (r.event_time, r.event_id.encode()))
    want = defaultdict(list)
    for r in rows:
        want[r.campaign_id].append((r.event_time, r.event_id))
    got, partitions = defaultdict(dict), defaultdict(set)
    for m in jobs.publish_keyed(spark, folder, scratch_dir).collect():
        event = json.loads(m.payload)
        at = dt.datetime.fromisoformat(event["timestamp"])
        got[m.msg_key][m.key_position] = (at.astimezone(dt.timezone.utc).replace(tzinfo=None), event["event_id"])
        partitions[m.msg_key].add(m.topic_partition)
    assert {k: [v[i] for i in range(len(v))] for k, v in got.items()} == want
    assert all(len(p) == 1 for p in partitions.values())


def test_written_time_takes_the_nearest_offset(spark):
    cases = [("2026-03-02 10:00:00", "2026-03-02", "2026-03-02T10:00:00+00:00"),
             ("2026-03-02 04:30:00.25", "2026-03-01", "2026-03-01T23:30:00.250000-05:00"),
             ("2026-03-02 22:00:00", "2026-03-03", "2026-03-03T00:00:00+02:00"),
             ("2026-03-02 00:00:00", "2026-03-01", "2026-03-01T23:00:00-01:00"),
             ("2026-03-02 00:00:00", "2026-03-03", "2026-03-02T00:00:00+00:00"),
             ("2026-03-02 23:59:59", "2026-03-01", "2026-03-02T23:59:59+00:00")]
    df = spark.createDataFrame([(t, d) for t, d, _ in cases], "t string, d string").select(
        replay.written_time(F.col("t").cast("timestamp"), F.col("d").cast("date")))
    assert [r[0] for r in df.collect()] == [want for *_, want in cases]


def _messages(spark, ids):
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, f"c{i % 3}", f"p{i}", 0, i, at) for i in ids], MESSAGES)
