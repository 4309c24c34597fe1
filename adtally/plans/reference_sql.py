"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `sql/<job>.sql` file computes, over the input tables registered as
views under their own names, the result of the job of the same name run
with its default parameters.  The tests compare each job with its SQL.
"""

from __future__ import annotations

from importlib import resources

JOBS_WITH_SQL = (
    "campaign_report", "campaign_report_raw", "campaign_daily_kpis", "campaign_kpis_nullable",
    "compact_rollup", "campaign_daily", "event_count", "purge_retention", "compact_facts",
    "reconcile_rollup_facts", "reach_frequency", "delivery_breakdown", "conversion_attribution",
    "delivery_cube", "top_creatives", "audience_overlap", "user_sessions",
)


def sql_for(job: str) -> str:
    """The reference SQL text of a job."""
    return resources.files("adtally.plans").joinpath("sql", f"{job}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {job: sql_for(job) for job in JOBS_WITH_SQL}
