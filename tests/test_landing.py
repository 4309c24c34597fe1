"""Landing rules checked against a plain-Python restatement, on whole tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from adtally.operators import landing
from adtally.plans import jobs
from tests.conftest import data_dir

INGEST = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def test_every_message_is_landed_or_rejected(spark):
    folder = data_dir("odd")
    msgs = jobs.messages(spark, folder)
    classified = landing.classify(msgs, INGEST.isoformat())
    n_facts = landing.facts_of(classified).count()
    n_rejects = landing.rejects_of(classified).count()
    assert n_facts + n_rejects == msgs.count()


def _same_text(got, value):
    """A decoded field against the parsed JSON value it came from."""
    if value is None:
        return got is None
    if isinstance(value, str):
        return got == value
    if isinstance(value, bool):
        return got == ("true" if value else "false")
    if isinstance(value, (int, float)):
        return got is not None and float(got) == float(value)
    return got is not None and json.loads(got) == value


def test_numbers_keep_their_written_text(spark):
    payload = '{"bid_price_cpm": 1.50, "clearing_price_cpm": 1e308, "user_id": 42, "event_id": "x"}'
    msgs = spark.createDataFrame([(1, payload)], "message_id bigint, payload string")
    row = landing.decoded_payloads(msgs).first()
    assert (row.bid_price_cpm, row.clearing_price_cpm, row.user_id, row.event_id) == ("1.50", "1e308", "42", "x")


def test_a_retried_load_lands_once(spark):
    once = jobs.land_events_batch(spark, data_dir("sf0.001"))
    assert Counter(jobs.land_events_batch_rerun(spark, data_dir("sf0.001")).collect()) == Counter(once.collect())
