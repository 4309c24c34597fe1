"""Behaviour on small hand-built inputs: landing, reports and edge cases."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from adtally.operators import landing
from adtally.schemas import FACT_COLUMNS, MESSAGES
from adtally.sources import tables

INGEST = "2026-05-19T03:00:00Z"
BASE = {"event_type": "impression", "campaign_id": "spring-shoes", "timestamp": "2026-05-17T06:45:12Z"}


def messages(spark, payloads):
    rows = [(i, None, p if isinstance(p, str) else json.dumps(p), 0, i, dt.datetime(2026, 6, 1))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGES)


def landed(spark, payloads):
    c = landing.classify(messages(spark, payloads), INGEST)
    return landing.facts_of(c).collect(), {r.message_id: r.reject_reason for r in landing.rejects_of(c).collect()}


def one(spark, **changes):
    facts, rejects = landed(spark, [{**BASE, **changes}])
    return facts[0] if facts else rejects[0]


@pytest.mark.parametrize("kind", ["impression", "click", "win", "conversion", "video_start", "video_complete"])
def test_each_type_sets_its_own_flag_and_only_wins_book_revenue(spark, kind):
    row = one(spark, event_type=kind, clearing_price_cpm=7.25)
    flags = {name: row[f"is_{name}"] for name in ("impression", "click", "win", "conversion")}
    assert flags == {name: int(name == kind) for name in flags}
    assert row.revenue_usd == (0.00725 if kind == "win" else 0.0) and row.clearing_price_cpm == 7.25


@pytest.mark.parametrize("etype", ["purchase", "Win", " click", None])
def test_unknown_type_rejected(spark, etype):
    assert one(spark, event_type=etype) == "unknown_event_type"


def test_missing_campaign_rejected_blank_kept(spark):
    facts, rejects = landed(spark, [{k: v for k, v in BASE.items() if k != "campaign_id"},
                                    {**BASE, "campaign_id": ""}, {**BASE, "campaign_id": None},
                                    {**BASE, "campaign_id": " "}])
    assert rejects == {0: "missing_campaign_id", 1: "missing_campaign_id", 2: "missing_campaign_id"}
    assert [f.campaign_id for f in facts] == [" "]


def test_times_are_stored_in_utc_and_dated_as_written(spark):
    for text, instant in [("2026-05-17T06:45:12", (17, 6, 45, 12)), ("2026-05-17T01:15:00+09:00", (16, 16, 15)),
                          ("2026-05-17T21:30:00-03:30", (18, 1, 0))]:
        row = one(spark, timestamp=text)
        assert row.event_time == dt.datetime(2026, 5, *instant) and row.event_date == dt.date(2026, 5, 17)


# Made-up malformed times for the test.
@pytest.mark.parametrize("ts", ["", "2026", "10:00:00", "2026-02-30T00:00:00Z", "20260601T100000", "yesterday"])
def test_bad_times_rejected(spark, ts):
    assert one(spark, timestamp=ts) == "bad_timestamp"


@pytest.mark.parametrize("ts", [None, 1780000000, "absent"])
def test_missing_time_defaults_to_ingest(spark, ts):
    event = {**BASE, "timestamp": ts} if ts != "absent" else {k: v for k, v in BASE.items() if k != "timestamp"}
    row = landed(spark, [event])[0][0]
    assert row.event_time == dt.datetime(2026, 5, 19, 3) and row.event_date == dt.date(2026, 5, 19)


@pytest.mark.parametrize("given, stored", [("2.75", 2.75), ("", 0.0), (None, 0.0), (-3.5, -3.5), ("cheap", None), (1e15, None)])
def test_prices_are_numbers_or_rejected(spark, given, stored):
    got = one(spark, event_type="win", clearing_price_cpm=given)
    if stored is None:
        assert got == "bad_number"
    else:
        assert (got.clearing_price_cpm, got.revenue_usd) == (stored, stored / 1000)


# Made-up corrupted payloads for the test.
@pytest.mark.parametrize("payload", ["{bad", "[1,2]", "null", "", "42", '""', "{'event_type': 'click'}",
                                     '{"event_type": "impression"} trailing',
                                     '{"event_type": "impression", "campaign_id": "c"}{"a": 1}',
                                     '{"event_type": "impression", "campaign_id": "c"}, {"a": 1}',
                                     '{"event_type": "impression", "campaign_id": "c"}}'])
def test_malformed_payloads(spark, payload):
    facts, rejects = landed(spark, [payload])
    assert facts == [] and rejects == {0: "malformed_json"}


def test_nested_objects_are_still_objects(spark):
    facts, rejects = landed(spark, ['{"event_type": "impression", "campaign_id": "c", "x": {"y": {"z": 1}}, '
                                    '"w": [{"a": 1}, {"b": 2}], "timestamp": "2026-06-01T10:00:00Z"}'])
    assert rejects == {} and len(facts) == 1


def test_fact_columns_in_table_order(spark):
    facts, _ = landed(spark, [BASE])
    assert tuple(facts[0].asDict().keys()) == FACT_COLUMNS


def test_null_dimension_becomes_empty(spark):
    assert one(spark, creative_id=None).creative_id == ""


def _mixed_events(seed=11, n=240):
    """Made-up events of three campaigns over five days."""
    rng = random.Random(seed)
    return [{"campaign_id": rng.choice(["alpha", "beta", "video only"]), "event_id": f"e{i}",
             "event_type": rng.choice(["impression"] * 6 + ["click", "click", "win", "conversion"]),
             "timestamp": f"2026-05-{rng.randint(11, 15)}T12:00:00Z", "clearing_price_cpm": rng.randint(1, 9999) / 1000}
            for i in range(n)]
