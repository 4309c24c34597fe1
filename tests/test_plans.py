"""Physical plans: pruning reaches the scan and no Python UDF sits in any job."""

from __future__ import annotations

import pytest

from adtally.plans import jobs
from adtally.sources import tables
from tests.conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["campaign_report", "campaign_report_raw", "decode_payloads", "normalize_time",
                                 "validate_intake", "ingest_batches", "reject_reason_counts",
                                 "reconcile_rollup_facts", "campaign_report_dedup"])
def test_no_python_in_plans(spark, job):
    plan = plan_of(getattr(jobs, job)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_landing_reads_only_the_payload_column_it_needs(spark):
    from adtally.operators import landing
    plan = plan_of(landing.facts_of(landing.classify(jobs.messages(spark, data_dir("sf0.001")), jobs.DEFAULT_INGEST_TIME)))
    assert "ReadSchema: struct<payload:string>" in plan
