"""Physical plans of the read-only jobs: no cartesian products or nested-loop
joins, no row-at-a-time Python, and scans read only the columns they need."""

import pytest

from oracle import data_dir
from tenantlake.plans import activity, scans, snapshots

JOBS = [getattr(activity, n) for n in (
    "daily_activity_summary", "daily_active_users_by_capacity", "top_viewed_reports",
    "inactive_workspaces", "user_first_last_activity", "new_users_per_day",
    "approx_distinct_users_daily", "approx_user_activity_quantiles", "activity_hourly_heatmap",
    "failed_activity_rates", "late_activity_report", "duplicate_activity_report", "user_sessions",
    "workspace_activity_rank", "rolling_active_users", "activity_volume_anomalies",
    "data_export_audit", "item_activity_drilldown", "enrich_activities",
    "tenant_activity_overview", "validate_landed_activities")] + [
    getattr(snapshots, n) for n in (
        "current_workspace_state", "workspace_history", "capacity_sku_changes",
        "workspace_capacity_moves", "tenant_setting_changes", "capacities_by_region",
        "delegated_setting_overrides", "security_group_exposure", "git_coverage_by_capacity",
        "git_branch_inventory", "refresh_failure_rates", "refresh_schedule_load",
        "long_running_refreshes")] + [
    getattr(scans, n) for n in (
        "scan_workspaces", "scan_items", "scan_dataset_tables", "scan_datasources",
        "scan_access_rights", "external_user_access", "orphaned_workspaces",
        "personal_workspace_items", "datasource_inventory", "unused_items",
        "refreshed_but_unused_models")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python_rows(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    df = activity.daily_activity_summary(spark, data_dir("sf0.01"))
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "ReadSchema: struct<activity_id:string,creation_time:timestamp,extracted_at:timestamp," \
           "activity:string,user_id:string,is_success:boolean>" in plan
    assert "user_agent" not in plan and "details" not in plan


def test_dimensions_are_stored_before_activities_join_them(spark):
    """Else a busy workspace cannot be split over several tasks."""
    read = activity.enrich_activities(spark, data_dir("sf0.001")).inputFiles()
    assert any("activity_log" in f for f in read)
    assert not any("_snapshots" in f for f in read)
