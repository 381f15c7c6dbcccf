"""Distinct users for any period, from small summaries stored per day.

Distinct counts of days don't add up to those of a week, since people return. Each
day's users are therefore kept as a HyperLogLog sketch for every member: the tenant,
each capacity and each workspace. Sketches merge, so any range of dates is answered
from the stored ones, without reading activities again. Small groups are counted
almost exactly; the standard error of large ones is about 0.7 %.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.columns import user_key, utc_date
from tenantlake.operators.tables import read_back, replace_dates
from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table

#: Registers of a sketch as a power of two. A full sketch takes that many bytes.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "activity_date date, level string, member_id string, users binary"


def store_user_summaries(activity_log: DataFrame, path: str) -> None:
    """Summarise the users of each day and member into the table at ``path``.

    ``activity_log`` holds all rows of its days; these days' stored summaries are
    replaced. Repeated rows change nothing."""
    rows = activity_log.select(utc_date("creation_time").alias("activity_date"), "capacity_id", "workspace_id", user_key().alias("user_key"))
    member = lambda level, column: F.struct(F.lit(level).alias("level"), column.cast("string").alias("member_id"))
    members = F.array(member("tenant", F.lit(None)), member("capacity", F.col("capacity_id")), member("workspace", F.col("workspace_id")))
    summaries = (rows.select("activity_date", "user_key", F.explode(members).alias("m")).where("m.level = 'tenant' or m.member_id is not null")
                 .groupBy("activity_date", "m.level", "m.member_id").agg(F.hll_sketch_agg("user_key", F.lit(SKETCH_BITS)).alias("users")))
    days = [r[0] for r in rows.select("activity_date").distinct().collect()]
    replace_dates(summaries, path, "activity_date", days)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, path, spark.createDataFrame([], SUMMARY_SCHEMA).schema)


def _merged_users(sketches: str = "users") -> F.Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double").alias("users_estimate")


def users_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``level, member_id, users_estimate`` from ``first`` to ``last``, both included.
    Only the summaries of these days are read."""
    return summaries.where(F.col("activity_date").between(first, last)).groupBy("level", "member_id").agg(_merged_users())


def users_per_period(summaries: DataFrame) -> DataFrame:
    """The users of every member on each day, in each week (from Monday) and month,
    and over all dates: ``level, member_id, period, period_start, users_estimate``."""
    start = summaries.agg(F.min("activity_date")).scalar()
    day = F.col("activity_date")
    trunc = lambda unit: F.to_date(F.date_trunc(unit, day))
    periods = {"day": day, "week": trunc("week"), "month": trunc("month"), "all": start}
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("period"), begin.alias("period_start")) for name, begin in periods.items())))
    return (summaries.select("level", "member_id", each.alias("p"), "users").groupBy("level", "member_id", "p.period", "p.period_start").agg(_merged_users()))


def active_users_any_period(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Store the daily user summaries of the landed activities and answer the usual
    periods from them. With an existing ``output``, its days are replaced."""
    path = output or f"{run_folder(spark, 'active-users')}/user_summaries"
    store_user_summaries(read_table(spark, base_dir, "activity_log"), path)
    return users_per_period(read_summaries(spark, path))


#: The exact counts that the estimates stand for.
EXACT_USERS_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', creation_time) AS DATE) AS d, lower(trim(user_id)) AS u, capacity_id, workspace_id FROM activity_log),
m AS (SELECT 'tenant' AS level, CAST(NULL AS VARCHAR) AS member_id, d, u FROM r
      UNION ALL SELECT 'capacity', capacity_id, d, u FROM r WHERE capacity_id IS NOT NULL
      UNION ALL SELECT 'workspace', workspace_id, d, u FROM r WHERE workspace_id IS NOT NULL),
p AS (SELECT level, member_id, u, 'day' AS period, d AS period_start FROM m
      UNION ALL SELECT level, member_id, u, 'week', CAST(date_trunc('week', d) AS DATE) FROM m
      UNION ALL SELECT level, member_id, u, 'month', CAST(date_trunc('month', d) AS DATE) FROM m
      UNION ALL SELECT level, member_id, u, 'all', (SELECT min(d) FROM r) FROM m)
SELECT level, member_id, period, period_start, count(DISTINCT u) AS users FROM p GROUP BY 1, 2, 3, 4
"""
