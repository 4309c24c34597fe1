"""What users did, in order: sessions, and the creatives on their way to a conversion.

Both first order a user's events within short slots of time and then join the
slots through a few rows each, so a user with very many events is shared out
over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.rounding import round_exact
from adtally.schemas import SPEND

_SESSION_SUMS = ("events", "impressions", "clicks", "conversions", "conversion_value_usd")
_CREDITS = pa.schema({"campaign_id": pa.string(), "creative_id": pa.string(), "removal_effect": pa.float64(),
                      "credited_conversions": pa.float64()})


def user_sessions(facts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's events in sessions: an event `gap_minutes` or more after the one before starts a new session.

    Returns user_id, session_start, session_end, events, impressions, clicks,
    conversions, campaigns (different ones) and conversion_value_usd.  Events
    without a user are left out.
    """
    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        """Stretches of time (`first` to `last`) less than the gap apart become one."""
        order = Window.partitionBy("user_id", *keys).orderBy("first")
        apart = F.col("first") - F.lag("last").over(order) >= gap_minutes * 60_000_000
        return (rows.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("part", F.sum("new").over(order))
                .groupBy("user_id", *keys, "part")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in _SESSION_SUMS),
                     F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"))
                .drop("part"))

    value = F.when(F.col("event_type") == "conversion", round_exact(F.col("conversion_value_usd"), 6).cast(SPEND)).otherwise(0)
    at = F.unix_micros("event_time")
    moments = (facts.where("user_id <> ''").groupBy("user_id", F.date_trunc("hour", "event_time").alias("hour"), at.alias("first"))
               .agg(F.count("*").alias("events"), *(F.count_if(F.col("event_type") == t).alias(f"{t}s") for t in ("impression", "click", "conversion")),
                    F.sum(value).alias("conversion_value_usd"), F.collect_set("campaign_id").alias("seen"))
               .withColumn("last", F.col("first")))
    sessions = joined(joined(moments, "hour").drop("hour"))
    return sessions.select("user_id", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
                           "events", "impressions", "clicks", "conversions", F.size("seen").cast("long").alias("campaigns"),
                           F.col("conversion_value_usd").cast(SPEND).alias("conversion_value_usd"))


def creative_moves(facts: DataFrame) -> DataFrame:
    """Moves between creatives on users' paths: campaign_id, source, target, outcome, moves.

    Impressions and clicks are touches of a creative; a conversion ends a path.
    `source` is null at the start of a path, `target` is null at its end, and
    `outcome` is then 'converted' or 'lost'.  Paths without touches have no moves.
    """
    user, day = ("campaign_id", "user_id"), F.to_date("event_time").alias("day")
    converted = F.col("event_type") == "conversion"
    step = F.struct("event_time", converted.alias("converted"), F.when(~converted, F.col("creative_id")).alias("creative"))
    steps = (facts.where("event_type in ('impression', 'click', 'conversion') and user_id <> ''")
             .select(*user, day, step.alias("step")).distinct())
    days = steps.groupBy(*user, "day").agg(F.max("step").alias("last_step"))
    by_day = Window.partitionBy(*user).orderBy("day")
    days = days.select(*user, "day", F.lag("last_step").over(by_day).alias("carried"),
                       F.when(F.lead("day").over(by_day).isNull(), F.col("last_step")).alias("final"))
    in_day = Window.partitionBy(*user, "day").orderBy("step")
    moves = (steps.withColumn("before", F.lag("step").over(in_day)).join(days.select(*user, "day", "carried"), [*user, "day"])
             .select("campaign_id", F.coalesce("before", "carried")["creative"].alias("source"), F.col("step.creative").alias("target"),
                     F.when(F.col("step.converted"), "converted").alias("outcome"))
             .where("source is not null or outcome is null"))
    lost = (days.where("not final.converted")
            .select("campaign_id", F.col("final.creative").alias("source"), F.lit(None).cast("string").alias("target"), F.lit("lost").alias("outcome")))
    return moves.union(lost).groupBy("campaign_id", "source", "target", "outcome").agg(F.count("*").alias("moves"))


def _invert(a: np.ndarray, block: int = 512) -> np.ndarray:
    """Inverse of `a` in its own memory; pivots stay in their blocks, which suits chains that end."""
    for start in range(0, len(a), block):
        own = slice(start, start + block)
        pivot = np.linalg.inv(a[own, own])
        row, column = pivot @ a[own], a[:, own].copy()
        row[:, own] = pivot
        a[:, own] = 0
        for other in range(0, len(a), block):
            if other != start:
                a[other:other + block] -= column[other:other + block] @ row
        a[own] = row
    return a


def removal_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removal effect and credit of each creative of one campaign, from its moves.

    A conversion is lost without a creative if its path passes through it: the
    chance ever to reach the creative times the chance to convert from there.
    Moves are held as numbers, and one square matrix over the creatives.
    """
    places: dict[str, int] = {}

    def numbered(names: pa.Array) -> np.ndarray:
        """Each name's place, -1 for null."""
        coded = names.dictionary_encode()
        own = [places.setdefault(name, len(places)) for name in coded.dictionary.to_pylist()]
        return np.array([*own, -1], np.int32)[coded.indices.fill_null(len(own)).to_numpy(zero_copy_only=False)]

    moves, campaign = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        campaign = batch.column("campaign_id")[0].as_py()
        source, target = numbered(batch.column("source")), numbered(batch.column("target"))
        lost = pc.equal(batch.column("outcome"), "lost").fill_null(False).to_numpy(zero_copy_only=False)
        moves.append((source, np.where(lost, np.int32(-2), target), batch.column("moves").to_numpy()))
    names, n = sorted(places), len(places)
    rank = np.full(n + 1, n)                   # the start, place -1, comes last
    rank[[places[name] for name in names]] = np.arange(n)
    chances, converted, total = np.zeros((n + 1, n)), np.zeros(n + 1), np.zeros(n + 1)
    for source, target, size in moves:
        source, on = rank[source], target >= 0
        np.add.at(total, source, size)
        np.add.at(converted, source[target == -1], size[target == -1])
        np.add.at(chances, (source[on], rank[target[on]]), size[on])
    conversions = converted.sum()
    if not conversions:
        yield pa.RecordBatch.from_pylist([], schema=_CREDITS)
        return
    chances /= total[:, None]
    convert_next, first = converted[:n] / total[:n], chances[n].copy()
    leads, before = np.append(convert_next > 0, False), -1
    while leads.sum() > before:
        before = leads.sum()
        for source, target, _ in moves:
            on = target >= 0
            leads[rank[source[on]][leads[rank[target[on]]]]] = True
    leads = leads[:n]
    stays = chances[:n]
    np.subtract(0, stays, out=stays)
    stays[np.diag_indices(n)] += 1
    visits = _invert(stays)                    # expected visits of each creative from each other one
    convert = visits @ convert_next
    reached = (first @ visits) / np.diag(visits)
    effect = np.where(leads, reached * convert / (first @ convert), 0.0)
    yield pa.RecordBatch.from_arrays([pa.array([campaign] * n, pa.string()), pa.array(names, pa.string()), pa.array(effect),
                                      pa.array(conversions * effect / effect.sum())], schema=_CREDITS)


def multi_touch_attribution(facts: DataFrame) -> DataFrame:
    """Each campaign's conversions shared among the creatives on its users' paths, by removal effect.

    The paths of a campaign form a first-order Markov chain.  Only its moves,
    at most one row per pair of creatives, meet in one task; campaigns without
    a converted path have no rows.
    """
    moves = creative_moves(facts).select("campaign_id", "source", "target", "outcome", "moves")
    return moves.groupBy("campaign_id").applyInArrow(
        removal_effects, "campaign_id string, creative_id string, removal_effect double, credited_conversions double")
