"""Reach, prices, sessions, attribution and schema drift against plain Python.  All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from adtally.operators import journeys, quality, summaries
from adtally.plans import jobs
from adtally.schemas import FACTS, STAMPED_FIELDS
from tests.conftest import data_dir

START = dt.datetime(2026, 3, 1)


def facts(spark, events):
    """Fact rows from (minutes after the start, event_type, campaign, user, creative)."""
    defaults = {f.name: {"string": "", "double": 0.0, "int": 0}.get(f.dataType.simpleString()) for f in FACTS}
    rows = []
    for minutes, kind, campaign, user, creative in events:
        at = START + dt.timedelta(minutes=minutes)
        rows.append(tuple({**defaults, "event_time": at.replace(tzinfo=dt.timezone.utc), "event_date": at.date(), "event_type": kind,
                           "campaign_id": campaign, "user_id": user, "creative_id": creative}.values()))
    return spark.createDataFrame(rows, FACTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_reach_is_within_five_percent(spark, folder):
    seen = defaultdict(lambda: defaultdict(set))
    for r in jobs.landed_events(spark, data_dir(folder)).where("event_type = 'impression' and user_id <> ''").collect():
        seen[r.campaign_id][r.event_date].add(r.user_id)
    got = {(r.campaign_id, r.event_date): r for r in jobs.rolling_reach(spark, data_dir(folder)).collect()}
    assert set(got) == {(c, d) for c, days in seen.items() for d in days}
    for (campaign, day), row in got.items():
        for name, length in (("reach_1d", 1), ("reach_7d", 7), ("reach_30d", 30), ("reach_total", 10**4)):
            exact = len(set().union(*(u for d, u in seen[campaign].items() if 0 <= (day - d).days < length)))
            assert abs(row[name] - exact) <= 0.05 * exact


def test_reach_of_many_users_over_any_span(spark):
    table = spark.range(400_000).selectExpr("date_add(date'2026-03-01', cast(id % 4 as int)) event_date", "'c' campaign_id",
                                            "'impression' event_type", "cast(id div 2 as string) user_id")
    stored = summaries.reach_summaries(table)
    for span, exact in (((None, None), 200_000), (("2026-03-02", "2026-03-03"), 200_000), (("2026-03-01", "2026-03-02"), 100_000)):
        assert abs(summaries.reach_between(stored, *span).first().reach - exact) < 0.03 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_percentiles_are_within_one_percent(spark, folder):
    prices = defaultdict(list)
    for r in jobs.landed_events(spark, data_dir(folder)).where("event_type = 'win'").collect():
        if r.clearing_price_cpm and abs(r.clearing_price_cpm) < float("inf"):
            prices[r.publisher_domain].append(r.clearing_price_cpm)
    got = jobs.clearing_price_percentiles(spark, data_dir(folder)).collect()
    assert {r.publisher_domain for r in got} == set(prices) and len(got) == len(prices)
    for r in got:
        own = prices[r.publisher_domain]
        assert (r.wins, r.min_cpm, r.max_cpm) == (len(own), min(own), max(own))
        assert list(r[2:]) == sorted(r[2:])
        for q in summaries.PERCENTILES:
            value = r[f"p{q}_cpm"]
            assert value in own
            assert sum(p < value for p in own) <= (q + 1) / 100 * len(own) and sum(p <= value for p in own) >= (q - 1) / 100 * len(own)


def test_percentiles_of_many_prices(spark):
    table = spark.range(500_000).selectExpr("date_add(date'2026-03-01', cast(id % 30 as int)) event_date", "'p' publisher_domain",
                                            "'win' event_type", "cast(1 + (id * 7919) % 500000 as double) clearing_price_cpm")
    row = summaries.price_percentiles(summaries.price_summaries(table)).first()
    assert all(abs(row[f"p{q}_cpm"] - q * 5000) <= 5000 for q in summaries.PERCENTILES)


def test_sessions_end_exactly_at_the_gap(spark):
    events = [(0, "click", "a", "u", ""), (29.99, "impression", "b", "u", ""), (59.99, "click", "a", "u", ""),
              (5, "win", "a", "v", ""), (5, "win", "a", "v", ""), (60 * 24 - 10, "click", "a", "v", ""), (60 * 24 + 10, "click", "a", "v", ""),
              (1, "click", "a", "", "")]
    got = {(r.user_id, (r.session_start - START).total_seconds() / 60): (r.events, r.clicks, r.campaigns)
           for r in journeys.user_sessions(facts(spark, events)).collect()}
    assert got == {("u", 0): (2, 1, 2), ("u", 59.99): (1, 1, 1), ("v", 5): (2, 0, 1), ("v", 60 * 24 - 10): (2, 2, 1)}


def solve(paths, without=None):
    """Chance to convert in the chain of the given paths, by repeated steps; moves into `without` are lost."""
    moves = defaultdict(Counter)
    for path in paths:
        for a, b in zip(["start", *path], path, strict=False):
            moves[a][b] += 1
    chance = defaultdict(float, {"converted": 1.0})
    for _ in range(2000):
        for state, to in moves.items():
            chance[state] = sum(n * (0 if b == without else chance[b]) for b, n in to.items()) / sum(to.values())
    return chance["start"]


def test_attribution_equals_solving_each_chain(spark):
    rng = random.Random(4)
    events = [(rng.randrange(6000), rng.choice(["impression", "click", "impression", "conversion", "win"]), rng.choice("xy"),
               f"u{rng.randrange(25)}", rng.choice(["a", "b", "c", "d", "é", ""])) for _ in range(900)]
    events += [*events[:50], (1, "impression", "z", "u1", "a"), (2, "conversion", "z", "", "a"), (3, "conversion", "w", "u1", "a")]
    want = {}
    for campaign in "xyzw":
        paths, of_user = [], defaultdict(set)
        for at, kind, c, user, creative in events:
            if c == campaign and user and kind != "win":
                of_user[user].add((at, kind == "conversion", "" if kind == "conversion" else creative))
        for steps in of_user.values():
            path = []
            for _, converted, creative in sorted(steps, key=lambda s: (s[0], s[1], s[2].encode())):
                path.append("converted" if converted else ("c", creative))
                if converted:
                    paths.append(path)
                    path = []
            paths.append([*path, "lost"])
        paths = [p for p in paths if len(p) > 1]
        total = sum(p[-1] == "converted" for p in paths)
        if total:
            effects = {c: 1 - solve(paths, c) / solve(paths) for c in {s for p in paths for s in p if isinstance(s, tuple)}}
            want |= {(campaign, c[1]): (e, total * e / sum(effects.values())) for c, e in effects.items()}
    got = {(r.campaign_id, r.creative_id): (r.removal_effect, r.credited_conversions)
           for r in journeys.multi_touch_attribution(facts(spark, events)).collect()}
    assert set(got) == set(want) and len(want) == 12
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_schema_drift_counts_fields_and_types(spark):
    day = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    payloads = ['{"event_type": "click", "bid_price_cpm": 1.5, "New": [1], "event_type": 7, "event_type": 8}',
                '{"bid_price_cpm": null, "new": {"event_type": 1}, "geo_country": true}', "{}", "[1]", "{", None, '{"bid_price_cpm": "1"}']
    table = spark.createDataFrame([(i, day, p) for i, p in enumerate(payloads)], "message_id long, published_at timestamp, payload string")
    want = defaultdict(list)
    for i, payload in enumerate(payloads):
        if i in (3, 4, 5):
            continue
        pairs = json.loads(payload, object_pairs_hook=lambda pairs: pairs)
        kinds = {(k, "null" if v is None else "boolean" if v is True else "number" if isinstance(v, int | float)
                  else "string" if isinstance(v, str) else "array" if v == [1] else "object") for k, v in pairs}
        for key in kinds | {(f, "absent") for f in STAMPED_FIELDS if f not in dict(pairs)}:
            want[key].append(i)
    got = {(r.field, r.json_type): r for r in quality.payload_schema_drift(table).collect()}
    assert {k: (r.messages, r.first_message_id) for k, r in got.items()} == {k: (len(v), v[0]) for k, v in want.items()}
    expected = {("event_type", "string"), ("bid_price_cpm", "number"), ("bid_price_cpm", "null")}
    assert {k for k, r in got.items() if r.expected} == expected


def test_removal_effects_hold_one_matrix():
    """A made-up campaign in which each creative leads to the next few or converts: every removal costs something."""
    n = 1500
    names = [f"c{i:04d}" for i in range(n)]
    rows = [(names[i], names[(i + k) % n], None) for i in range(n) for k in range(1, 6)]
    rows += [(None, name, None) for name in names] + [(name, None, "converted") for name in names]
    source, target, outcome = (pa.array(c, pa.string()) for c in zip(*rows))
    moves = pa.table([pa.array(["a"] * len(rows)), source, target, outcome, pa.array([1] * len(rows))],
                     ["campaign_id", "source", "target", "outcome", "moves"])
    tracemalloc.start()
    try:
        got = pa.Table.from_batches(journeys.removal_effects(iter(moves.to_batches(1000))))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * 8 * n * n
    assert got.column("creative_id").to_pylist() == names
    effects = got.column("removal_effect").to_numpy()
    assert effects.min() > 0 and effects.max() - effects.min() < 1e-9
    assert abs(sum(got.column("credited_conversions").to_pylist()) - n) < 1e-6
