"""Capacities over time: who used them, so that their cost can be charged, and how much
activity to expect on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.plans.activity import ACTIVITIES_CTE, activities
from tenantlake.plans.snapshots import LOAD_CAPACITY_SNAPSHOTS_SQL, capacity_sku_by_day
from tenantlake.sources.tables import read_table


def capacity_chargeback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every capacity's days, split among the workspaces that used it, per month and SKU.

    A day is split in proportion to the activities of each workspace. Days without any,
    and the share of activities without a workspace, go to the missing workspace, so the
    shares always add up to the days that the capacity existed."""
    snapshots = read_table(spark, base_dir, "capacity_snapshots").where("capacity_id is not null")
    # One row per capacity, day and workspace: all that follows is small.
    used = (activities(spark, base_dir).where("capacity_id is not null")
            .groupBy("capacity_id", "activity_date", "workspace_id").agg(F.count(F.lit(1)).alias("activities")))
    spans = (used.select("capacity_id", "activity_date").union(snapshots.select("capacity_id", "snapshot_date"))
             .groupBy("capacity_id").agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last")))
    days = spans.select("capacity_id", F.explode(F.sequence("first", "last")).alias("activity_date"))
    skus = capacity_sku_by_day(snapshots, spans.select(F.max("last")).scalar())
    total = F.sum("activities").over(Window.partitionBy("capacity_id", "activity_date"))
    shares = used.withColumn("share", F.col("activities") / total)
    return (days.join(skus, ["capacity_id", "activity_date"], "left").join(shares, ["capacity_id", "activity_date"], "left")
            .groupBy("capacity_id", F.to_date(F.trunc("activity_date", "month")).alias("month"), "sku", "workspace_id")
            .agg(F.coalesce(F.sum("activities"), F.lit(0)).alias("activities"),
                 F.sum(F.coalesce("share", F.lit(1.0))).alias("capacity_days")))


CAPACITY_CHARGEBACK_SQL = ACTIVITIES_CTE + """
, used AS (SELECT capacity_id, activity_date AS d, workspace_id, count(*) AS n FROM acts WHERE capacity_id IS NOT NULL GROUP BY 1, 2, 3),
caps AS (SELECT * FROM (""" + LOAD_CAPACITY_SNAPSHOTS_SQL + """) t WHERE capacity_id IS NOT NULL),
spans AS (SELECT capacity_id, min(d) AS a, max(d) AS b FROM (
            SELECT capacity_id, d FROM used UNION ALL SELECT capacity_id, snapshot_date FROM caps) t GROUP BY 1),
days AS (SELECT capacity_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM spans),
named AS (SELECT days.*, caps.sku FROM days ASOF LEFT JOIN caps ON caps.capacity_id = days.capacity_id AND caps.snapshot_date <= days.d)
SELECT capacity_id, CAST(date_trunc('month', d) AS DATE) AS month, sku, workspace_id,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS activities, sum(coalesce(n / s, 1.0)) AS capacity_days
FROM named LEFT JOIN (SELECT *, sum(n) OVER (PARTITION BY capacity_id, d) AS s FROM used) u USING (capacity_id, d)
GROUP BY 1, 2, 3, 4
"""


def forecast_days(daily: DataFrame, key: str, last_day: F.Column, weeks: int = 8, horizon: int = 2) -> DataFrame:
    """Expected ``activities`` of every ``key`` on each day of the ``horizon`` weeks
    after ``last_day``: the median of the same weekday over the ``weeks`` before.

    ``daily`` has one row per key and ``activity_date``; days without a row count as
    zero from the first one of the key on. The median makes the sum of absolute errors
    least and passes over single unusual days."""
    # Days are told apart by how long before the last one they lie, as (week, place in it).
    ago = F.date_diff(last_day, F.col("activity_date"))
    recent = (daily.where(ago < 7 * weeks).groupBy(key, F.pmod(ago, F.lit(7)).alias("place"))
              .agg(F.collect_list(F.col("activities").cast("double")).alias("counts")))
    places = (daily.groupBy(key).agg(F.min("activity_date").alias("first"))
              .select(key, F.date_diff(last_day, F.col("first")).alias("age"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("place")))
    known = F.greatest(F.least(F.floor((F.col("age") - F.col("place")) / 7) + 1, F.lit(weeks)), F.lit(1)).cast("int")
    counts = F.coalesce("counts", F.array().cast("array<double>"))
    full = F.array_sort(F.concat(counts, F.array_repeat(F.lit(0.0), known - F.size(counts))))
    middle = (F.get("full", F.floor((F.size("full") - 1) / 2).cast("int")) + F.get("full", F.floor(F.size("full") / 2).cast("int"))) / 2
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda week: (7 * week - F.col("place")).cast("int")))
    return (places.join(recent, [key, "place"], "left").withColumn("full", full)
            .select(key, "place", middle.alias("expected_activities")).withColumn("ahead", ahead)
            .select(key, F.date_add(last_day, F.col("ahead")).alias("activity_date"), "expected_activities"))


def forecast_capacity_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected activities of every capacity on each of the 14 days after the last one
    that the activity log holds."""
    daily = activities(spark, base_dir).groupBy("capacity_id", "activity_date").agg(F.count(F.lit(1)).alias("activities"))
    return forecast_days(daily.where("capacity_id is not null"), "capacity_id", daily.select(F.max("activity_date")).scalar())
