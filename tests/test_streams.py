"""A stopped streaming job goes on through its own function and neither loses
nor repeats rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, duckdb_rows
from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table
from tenantlake.streaming import jobs
from tenantlake.streaming.sinks import land_in_order


@pytest.mark.slow
@pytest.mark.parametrize("job, table, sql", [
    (jobs.stream_activities_dedup, "activity_log", jobs.STREAM_ACTIVITIES_DEDUP_SQL),
    (jobs.stream_hourly_activity_counts, "activity_log", jobs.STREAM_HOURLY_ACTIVITY_COUNTS_SQL),
    (jobs.stream_current_workspaces, "workspace_snapshots", jobs.STREAM_CURRENT_WORKSPACES_SQL)])
def test_resumed_stream_equals_one_run(spark, job, table, sql, tmp_path):
    base = data_dir("sf0.01")
    landed = read_table(spark, base, table)
    early = f"{tmp_path}/{table}.parquet"
    landed.where(F.col("extracted_at") < dt.datetime(2026, 10, 1)).write.parquet(early)
    folder = run_folder(spark, "test_stream")
    job(spark, str(tmp_path), folder=folder, chunks=2)
    # The job stops here. Later extractions land, with late rows among them.
    job(spark, base, folder=folder, chunks=2)
    rows = [tuple(r) for r in job(spark, base, folder=folder).collect()]
    _, expected = duckdb_rows(base, sql)
    assert len(rows) == len(expected)
    keys = 2 if job is jobs.stream_hourly_activity_counts else 1
    key = lambda r: repr([str(v)[:19] for v in r[:keys]])
    assert sorted(map(key, rows)) == sorted(map(key, expected))
    if keys == 2:
        assert sum(r[2] for r in rows) == sum(r[2] for r in expected)


def test_late_rows_land_once(spark, tmp_path):
    at = lambda day: dt.datetime(2026, 1, day, 12)
    rows = [("a", at(2)), ("b", at(4)), ("b", at(4))]
    # Later rows come with an earlier, an equal and a greater time, one as a copy.
    for new in ([], [("c", at(1)), ("d", at(4)), ("b", at(4)), ("e", at(5))], []):
        rows += new
        land_in_order(spark.createDataFrame(rows, "id string, at timestamp"), "at", f"{tmp_path}/landing", 2)
        found = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/landing").collect()]
        assert sorted(found) == sorted(rows)


def test_the_earliest_row_is_kept_whatever_the_files(spark, tmp_path):
    """Many small files per chunk, which a stream may read in any order."""
    landed = read_table(spark, data_dir("sf0.001"), "activity_log")
    landed.repartition(23).write.parquet(f"{tmp_path}/activity_log.parquet")
    first = {r[0]: r[1] for r in landed.groupBy("activity_id").agg(F.min("extracted_at")).collect()}
    found = jobs.stream_activities_dedup(spark, str(tmp_path), chunks=3).collect()
    assert len(found) == len(first) and {r.activity_id: r.first_extracted_at for r in found} == first
