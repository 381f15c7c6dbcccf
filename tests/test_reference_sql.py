"""Every job that has reference SQL returns the same rows as that SQL run by
DuckDB over the same tables."""

import importlib

import pytest

from oracle import compare, data_dir

MODULES = ["tenantlake.plans.activity", "tenantlake.plans.snapshots", "tenantlake.plans.scans",
           "tenantlake.plans.deployment", "tenantlake.plans.curation",
           "tenantlake.plans.monitoring", "tenantlake.plans.history", "tenantlake.plans.listings",
           "tenantlake.plans.reporting_model", "tenantlake.plans.schema_changes", "tenantlake.plans.capacity_planning",
           "tenantlake.plans.freshness", "tenantlake.plans.pseudonyms", "tenantlake.plans.release_results", "tenantlake.streaming.jobs"]
SLOW = {"refresh_monitoring_lakehouse", "replay_weekly_loads", "stream_activities_dedup", "stream_current_workspaces",
        "stream_hourly_activity_counts"}


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                job = name[:-4].lower()
                marks = [pytest.mark.slow] if job in SLOW else []
                out.append(pytest.param(m, job, id=job, marks=marks))
    return out


@pytest.mark.parametrize("module,job", _cases())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, module, job, scale):
    mod = importlib.import_module(module)
    base = data_dir(scale)
    problems = compare(getattr(mod, job)(spark, base), base, getattr(mod, job.upper() + "_SQL"))
    assert not problems, problems
