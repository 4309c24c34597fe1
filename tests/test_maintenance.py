"""Compaction, deduplication, retention and versioned reads of the tables."""

from __future__ import annotations

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from adtally.plans import jobs
from adtally.sources import tables
from tests.conftest import data_dir


def rows(df):
    return Counter(map(tuple, df.collect()))


def _files_per_day(path):
    days = {}
    for f in glob.glob(os.path.join(path, "event_date=*", "**", "*.parquet"), recursive=True):
        day = f.split("event_date=")[1].split("/")[0]
        days[day] = days.get(day, 0) + 1
    return days


def test_dedup_keeps_every_id_once_and_blank_ids_all(spark, scratch_dir):
    folder = data_dir("odd")
    source = jobs.landed_events(spark, folder)
    out = jobs.dedup_events(spark, folder, table_root=f"{scratch_dir}/facts")
    ids = [r.event_id for r in out.collect()]
    non_blank = [i for i in ids if i != ""]
    assert len(non_blank) == len(set(non_blank))
    assert set(ids) == {r.event_id for r in source.select("event_id").distinct().collect()}
    assert ids.count("") == source.where(F.col("event_id") == "").count()
    assert set(rows(out)) <= set(rows(source))


def test_compact_rollup_keeps_totals(spark, scratch_dir):
    folder = data_dir("odd")
    out = jobs.compact_rollup(spark, folder, table_root=f"{scratch_dir}/rollup")
    src = jobs.rollup_partials(spark, folder)
    assert out.count() == src.select("event_date", "campaign_id").distinct().count()
    total = lambda df: df.agg(*[F.sum(c) for c in ("impressions", "clicks", "wins", "conversions", "spend_usd")]).first()
    assert total(out) == total(src)


def test_unwritten_table_reads_empty(spark, scratch_dir):
    assert tables.read_facts(spark, f"{scratch_dir}/never").count() == 0


def test_daily_rebuild_replaces_only_the_rebuilt_days(spark, scratch_dir):
    folder = data_dir("sf0.01")
    out = f"{scratch_dir}/daily"
    full = rows(jobs.campaign_daily(spark, folder, out_dir=out))

    def files(day):
        return sorted(glob.glob(os.path.join(out, f"event_date={day}", "*.parquet")))

    kept_before, rebuilt_before = files("2026-03-10"), files("2026-03-20")
    again = jobs.campaign_daily(spark, folder, date_from="2026-03-20", date_to="2026-03-21", out_dir=out)
    assert files("2026-03-10") == kept_before and kept_before
    assert files("2026-03-20") != rebuilt_before and files("2026-03-20")
    assert rows(again) == full


def test_ingest_writes_the_events_per_request(spark, scratch_dir):
    folder = data_dir("odd")
    events = jobs.ingest_batches(spark, folder, scratch_dir)
    receipts = spark.read.parquet(f"{scratch_dir}/receipts")
    assert receipts.count() == jobs.requests(spark, folder).count()
    assert receipts.groupBy().sum("events").first()[0] == events.count()
