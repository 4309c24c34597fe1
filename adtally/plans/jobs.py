"""Runnable jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables
(`ad_messages.parquet`, `ad_requests.parquet`, `landed_events.parquet`,
`rollup_partials.parquet`), plus its own parameters, and returns a
DataFrame.  Jobs that write tables put them in a fresh folder under the
session's shared checkpoint folder (see `adtally.session.shared_dir`) and
return what they read back from their own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import intake, journeys, landing, maintenance, quality, replay, summaries
from adtally.operators.rollup import daily_from_facts, merge_partials
from adtally.plans import insights, reports
from adtally.plans.landing import LandingTables, land
from adtally.session import configure, new_run_dir
from adtally.sources import tables, versions
from adtally.sources.spread import spread

# Ingest time used for events without a usable time of their own when a job
# is run without one: the first instant after the March 2026 reporting span.
DEFAULT_INGEST_TIME = "2026-04-01T00:00:00Z"
# Default span of the documented two-bound KPI query.
DEFAULT_SPAN = ("2026-03-01", "2026-03-31")
# Default retention: keep 30 days before the end of the span.
DEFAULT_AS_OF = "2026-03-31"
DEFAULT_KEEP_DAYS = 30
# Target size of compacted fact files.
ROWS_PER_FILE = 1_000_000


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(tables.read_messages(configure(spark), _path(tables_dir, "ad_messages")))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(tables.read_requests(configure(spark), _path(tables_dir, "ad_requests")))


def landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_facts(configure(spark), _path(tables_dir, "landed_events"))


def rollup_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_rollup(configure(spark), _path(tables_dir, "rollup_partials"))


# --- intake -----------------------------------------------------------------

def ingest_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each request body split into one row per element with its position.

    Also writes one receipt per request (`receipts/`: request_id, received_at
    and its number of events, 0 for an empty array or a body that is no array).
    """
    reqs = requests(spark, tables_dir)
    intake.receipts(reqs).write.mode("errorifexists").parquet(f"{out_dir or new_run_dir(spark, 'ingest')}/receipts")
    return intake.split_requests(reqs)


def validate_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or refuse each request whole, with a receipt count."""
    return intake.validate_requests(requests(spark, tables_dir))


def intake_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stamp accepted requests' events and publish them as keyed messages.

    Writes the topic (`topic/`) and one receipt per request (`receipts/`:
    accepted, reason and the number of events produced), and returns
    request_id, position, msg_key, event_id and event.
    """
    out_dir = out_dir or new_run_dir(spark, "intake")
    reqs = intake.with_items(requests(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        intake.validate_requests(reqs).write.mode("errorifexists").parquet(f"{out_dir}/receipts")
        intake.publish(intake.stamp_events(reqs), f"{out_dir}/topic")
    finally:
        reqs.unpersist()
    published = spark.read.schema(intake.PUBLISHED).parquet(f"{out_dir}/topic")
    return published.select("request_id", "position", "msg_key", "event_id", "event")


def _intake_landing(spark: SparkSession, tables_dir: str, ingest_time, out_dir: str) -> LandingTables:
    """Publish accepted requests to a topic folder, then land the topic."""
    stamped = intake.stamp_events(requests(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    topic = f"{out_dir}/topic"
    try:
        intake.publish(stamped, topic)
    finally:
        stamped.unpersist()
    published = spread(spark.read.schema(intake.PUBLISHED).parquet(topic))
    out = LandingTables(f"{out_dir}/landed")
    land(published, out, ingest_time, reject_keep=("request_id", "position", "payload"))
    return out


def intake_to_facts(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME) -> DataFrame:
    """Backfill: logged requests through intake and landing into fact rows."""
    out = _intake_landing(spark, tables_dir, ingest_time, new_run_dir(spark, "intake-facts"))
    return tables.read_facts(spark, out.facts)


def intake_to_report(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME) -> DataFrame:
    """End to end: requests accepted, landed, and reported from the rollup."""
    out = _intake_landing(spark, tables_dir, ingest_time, new_run_dir(spark, "intake-report"))
    return reports.campaign_report(tables.read_rollup(spark, out.rollup))


# --- landing ----------------------------------------------------------------

def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's payload decoded into the fifteen event fields as text."""
    return landing.decoded_payloads(messages(spark, tables_dir))


def normalize_time(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME) -> DataFrame:
    """Time status, instant and as-written date of every JSON-object message."""
    return landing.normalize_time(messages(spark, tables_dir), ingest_time)


def land_messages(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME,
                  out_dir: str | None = None) -> LandingTables:
    out = LandingTables(out_dir or new_run_dir(spark, "land"))
    land(messages(spark, tables_dir), out, ingest_time)
    return out


def land_events_batch(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME) -> DataFrame:
    """Land all messages; returns the fact table read back."""
    return tables.read_facts(spark, land_messages(spark, tables_dir, ingest_time).facts)


def land_events_batch_rerun(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME) -> DataFrame:
    """Land all messages twice under one load id, as a retried run does; returns the facts, each once."""
    out = LandingTables(new_run_dir(spark, "land-again"))
    for _ in range(2):
        land(messages(spark, tables_dir), out, ingest_time, load_id="retried")
    return tables.read_facts(spark, out.facts)


def rejected_events(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME) -> DataFrame:
    """Land all messages; returns the quarantine table read back."""
    return tables.read_rejects(spark, land_messages(spark, tables_dir, ingest_time).rejects)


def messages_to_report(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME,
                       campaign_id=None, date_from=None, date_to=None) -> DataFrame:
    """Land all messages, then report from the rollup the landing wrote."""
    out = land_messages(spark, tables_dir, ingest_time)
    return reports.campaign_report(tables.read_rollup(spark, out.rollup), campaign_id, date_from, date_to)


def reject_reason_counts(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME) -> DataFrame:
    """Rejected messages per publication day and rule."""
    return quality.reject_reason_counts(landing.classify(messages(spark, tables_dir), ingest_time))


def late_arrival_counts(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME) -> DataFrame:
    """Valid events per (arrival day, earlier event day)."""
    return quality.late_arrival_counts(landing.classify(messages(spark, tables_dir), ingest_time))


def late_restatements(spark: SparkSession, tables_dir: str, ingest_time=DEFAULT_INGEST_TIME) -> DataFrame:
    """Past campaign days that late events changed, with each total before and after."""
    return insights.late_restatements(messages(spark, tables_dir), ingest_time)


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types that producers sent on each day, and which of them the event schema foresees."""
    return quality.payload_schema_drift(messages(spark, tables_dir))


def publish_keyed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish all facts again as keyed messages in time order; returns the topic read back."""
    topic_dir = f"{out_dir or new_run_dir(spark, 'replay')}/topic"
    replay.publish(replay.keyed_messages(landed_events(spark, tables_dir)), topic_dir)
    return (spark.read.schema(replay.REPLAYED).parquet(topic_dir)
            .select("msg_key", "key_position", "topic_partition", "payload"))


# --- facts and rollup -------------------------------------------------------

def event_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the fact table; an unwritten table counts 0."""
    return landed_events(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_events"))


def campaign_daily(spark: SparkSession, tables_dir: str, date_from=None, date_to=None,
                   out_dir: str | None = None) -> DataFrame:
    """Rebuild the daily rollup from facts for the given days; returns the table read back.

    Writes partitioned by event_date, replacing only the rebuilt days.  A day
    that no longer has facts is replaced by one row without a campaign, which
    `tables.read_rollup` leaves out.
    """
    daily = daily_from_facts(reports.filter_dates(landed_events(spark, tables_dir), date_from, date_to))
    days = []
    if out_dir is not None:      # at most one row per calendar day; read first, as the folder is written next
        stored = reports.filter_dates(tables.read_rollup(spark, out_dir), date_from, date_to)
        days = [(r.event_date,) for r in stored.select("event_date").distinct().collect()]
    out_dir = out_dir or new_run_dir(spark, "campaign-daily")
    if days:
        emptied = spark.createDataFrame(days, "event_date date").join(daily.select("event_date").distinct(), "event_date", "left_anti")
        daily = daily.unionByName(emptied.select("event_date", *(
            F.lit(None if f.name == "campaign_id" else 0).cast(f.dataType).alias(f.name)
            for f in daily.schema if f.name != "event_date")))
    (daily.hint("rebalance", "event_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(out_dir))
    return tables.read_rollup(spark, out_dir)


def _table_head(spark: SparkSession, table_root: str | None, name: str, source: str):
    """(root, current version) of an existing versioned table, or of a new one
    whose first version is `source`."""
    configure(spark)
    if table_root is None:
        root = new_run_dir(spark, name)
        return root, versions.create(spark, root, source)
    head = versions.current(spark, table_root)
    return table_root, head if head is not None else versions.create(spark, table_root, source)


def compact_rollup(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Fold partial rollup rows into one per key, published as a new version."""
    root, head = _table_head(spark, table_root, "rollup", _path(tables_dir, "rollup_partials"))
    merged = merge_partials(versions.read_version(spark, head, tables.read_rollup))
    target = versions.new_data_path(root)
    merged = merged.hint("rebalance", "event_date").sortWithinPartitions("event_date", "campaign_id")
    tables.write_table(merged, target, ("event_date",))
    new = versions.publish(spark, root, target, note="compact", head=head)
    return versions.read_version(spark, new, tables.read_rollup)


def compact_facts(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                  rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the fact table into few large files per day, as a new version."""
    root, head = _table_head(spark, table_root, "facts", _path(tables_dir, "landed_events"))
    facts = versions.read_version(spark, head, tables.read_facts)
    target = versions.new_data_path(root)
    tables.write_table(maintenance.compaction_layout(facts, rows_per_file), target, ("event_date",))
    new = versions.publish(spark, root, target, note="compact", head=head)
    return versions.read_version(spark, new, tables.read_facts)


def dedup_events(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Keep one row per event id (all rows with an empty id), as a new version."""
    root, head = _table_head(spark, table_root, "facts", _path(tables_dir, "landed_events"))
    facts = versions.read_version(spark, head, tables.read_facts)
    target = versions.new_data_path(root)
    deduped = (maintenance.dedup_facts(facts).hint("rebalance", "event_date")
               .sortWithinPartitions("event_date", "campaign_id", "event_type"))
    tables.write_table(deduped, target, ("event_date",))
    new = versions.publish(spark, root, target, note="dedup", head=head)
    return versions.read_version(spark, new, tables.read_facts)


def purge_retention(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, keep_days: int = DEFAULT_KEEP_DAYS,
                    table_root: str | None = None) -> DataFrame:
    """Drop fact days on or before as_of - keep_days, from facts and rollup.

    Builds the rollup of the facts first (one version each), then publishes
    new versions of both whose retention floor hides the expired days: no
    data is rewritten.  Returns the retained facts.
    """
    root = table_root or new_run_dir(configure(spark), "retention")
    facts_root, rollup_root = f"{root}/facts", f"{root}/rollup"
    source = _path(tables_dir, "landed_events")
    if table_root is None:
        facts_head, rollup_head = versions.create(spark, facts_root, source), None
    else:
        facts_head = _table_head(spark, facts_root, "facts", source)[1]
        rollup_head = versions.current(spark, rollup_root)
    if rollup_head is None:
        rollup_path = versions.new_data_path(rollup_root)
        facts = versions.read_version(spark, facts_head, tables.read_facts)
        tables.write_table(daily_from_facts(facts).hint("rebalance", "event_date"), rollup_path, ("event_date",))
        rollup_head = versions.create(spark, rollup_root, rollup_path)
    floor = maintenance.retention_floor(as_of, keep_days)
    for table, head in ((facts_root, facts_head), (rollup_root, rollup_head)):
        keep_floor = floor if head.floor_date is None else max(floor, head.floor_date)
        new = versions.publish(spark, table, head.data_path, floor_date=keep_floor, note="retention", head=head)
        if table == facts_root:
            facts_head = new
    return versions.read_version(spark, facts_head, tables.read_facts)


def reconcile_rollup_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days, campaigns and measures where the stored rollup and the facts differ."""
    return quality.reconcile(landed_events(spark, tables_dir), rollup_partials(spark, tables_dir))


# --- reports ----------------------------------------------------------------

def campaign_report(spark: SparkSession, tables_dir: str, campaign_id=None, date_from=None, date_to=None) -> DataFrame:
    """The public KPI report from the daily rollup."""
    return reports.campaign_report(rollup_partials(spark, tables_dir), campaign_id, date_from, date_to)


def campaign_report_raw(spark: SparkSession, tables_dir: str, campaign_id=None, date_from=None, date_to=None) -> DataFrame:
    """The KPI report straight from the fact table."""
    return reports.campaign_report_from_facts(landed_events(spark, tables_dir), campaign_id, date_from, date_to)


def campaign_report_dedup(spark: SparkSession, tables_dir: str, campaign_id=None, date_from=None, date_to=None) -> DataFrame:
    """The KPI report over facts with replayed copies of an event id removed."""
    facts = reports.filter_dates(reports.filter_campaign(landed_events(spark, tables_dir), campaign_id),
                                 date_from, date_to)
    return reports.campaign_report_from_facts(maintenance.dedup_facts(facts))


def campaign_daily_kpis(spark: SparkSession, tables_dir: str, campaign_id=None, date_from=None, date_to=None) -> DataFrame:
    """Daily KPI trend per campaign from the rollup."""
    return reports.campaign_daily_kpis(rollup_partials(spark, tables_dir), campaign_id, date_from, date_to)


def campaign_kpis_nullable(spark: SparkSession, tables_dir: str, date_from=DEFAULT_SPAN[0],
                           date_to=DEFAULT_SPAN[1]) -> DataFrame:
    """The documented SQL variant of the KPI report over the rollup."""
    return reports.campaign_kpis_nullable(rollup_partials(spark, tables_dir), date_from, date_to)


def campaign_report_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public KPI report of one campaign over one week."""
    return campaign_report(spark, tables_dir, "cmp_q7h2k9", "2026-03-14", "2026-03-20")


def reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per campaign by how often they saw it."""
    return insights.reach_frequency(landed_events(spark, tables_dir))


def delivery_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and results of each campaign by line item, creative, publisher, placement, device and country."""
    return insights.delivery_breakdown(landed_events(spark, tables_dir))


def conversion_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions and their value per creative of the last click before them."""
    return insights.conversion_attribution(landed_events(spark, tables_dir))


def delivery_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of each campaign for every combination of line item, placement, device and country."""
    return insights.delivery_cube(landed_events(spark, tables_dir))


def top_creatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten creatives with the most clicks in each campaign."""
    return insights.top_creatives(landed_events(spark, tables_dir))


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that each pair of campaigns shares."""
    return insights.audience_overlap(landed_events(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events in sessions separated by 30 minutes without one."""
    return journeys.user_sessions(landed_events(spark, tables_dir))


def multi_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's conversions shared among all creatives on its users' paths."""
    return journeys.multi_touch_attribution(landed_events(spark, tables_dir))


def _summarised(spark: SparkSession, summary: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write daily summaries by event_date and return the table as read back."""
    out_dir = out_dir or new_run_dir(spark, name)
    tables.write_table(summary.hint("rebalance", "event_date"), out_dir, ("event_date",))
    return spark.read.schema(summary.schema).parquet(out_dir)


def rolling_reach(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Different users per campaign by day, week, month and since its start.

    Writes one reach summary per event_date and campaign_id, and answers from
    these alone.
    """
    return summaries.rolling_reach(_summarised(spark, summaries.reach_summaries(landed_events(spark, tables_dir)), "reach", out_dir))


def clearing_price_percentiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The spread of clearing prices per publisher, from one stored price summary per event_date and publisher."""
    return summaries.price_percentiles(_summarised(spark, summaries.price_summaries(landed_events(spark, tables_dir)), "prices", out_dir))
