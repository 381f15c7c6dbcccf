"""The reporting model: one fact table of activities and its dimensions, as named
tables that users query and build their own reports on.

Facts can name a workspace, capacity or item that no listing ever showed, for
example one that was deleted between two snapshots. Such members are inferred: they
get a dimension row from what the facts tell about them. Every key of a fact thus
finds exactly one row, and inner joins neither drop nor repeat facts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.columns import user_key, utc_date
from tenantlake.operators.dedup import current_rows, distinct_activities, latest_per_key
from tenantlake.operators.tables import read_back, register_table, write_partitions
from tenantlake.plans.activity import ACTIVITIES_CTE, capacity_attributes, quarantine_reasons
from tenantlake.plans.curation import ACTIVITY_COLUMNS
from tenantlake.plans.scans import SCAN_ITEMS_SQL
from tenantlake.session import run_folder
from tenantlake.sources.scans import current_scans, item_entries
from tenantlake.sources.tables import read_table

MODEL_TABLES = ["fact_activities", "dim_users", "dim_workspaces", "dim_capacities", "dim_items", "dim_dates"]


def with_inferred(listed: DataFrame, facts: DataFrame, key: str, known: dict[str, str]) -> DataFrame:
    """The ``listed`` members of a dimension, one row each, and after them those
    that only ``facts`` know, marked by ``inferred``.

    ``known`` maps attributes of the dimension to the fact columns that tell them: an
    inferred member takes them from its latest fact, and a listed one keeps its own.
    Its other attributes are null."""
    latest = (facts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("member"))
              .agg(F.count(F.lit(1)), *(F.max_by(column, F.struct("creation_time", "activity_id")).alias(name) for name, column in known.items()))
              .select(F.col("member").alias(key), *known))
    missing = latest.join(listed.select(key), key, "left_anti")
    return (listed.where(F.col(key).isNotNull()).withColumn("inferred", F.lit(False))
            .unionByName(missing.withColumn("inferred", F.lit(True)), allowMissingColumns=True))


def build_model(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Write all tables of the model from the landed feeds to ``folder``. Workspaces,
    capacities and items carry their latest known attributes."""
    log = quarantine_reasons(read_table(spark, base_dir, "activity_log")).where("reason is null")
    activities = (distinct_activities(log).withColumn("activity_date", utc_date("creation_time"))
                  .select(*ACTIVITY_COLUMNS, user_key("user_id").alias("user_key")))
    write_partitions(activities, f"{folder}/fact_activities", ["activity_date"])
    facts = read_back(spark, f"{folder}/fact_activities", activities.schema)
    typed = F.when(F.col("user_type").isNotNull(), F.struct("creation_time", "activity_id"))
    users = facts.groupBy("user_key").agg(F.max_by("user_type", typed).alias("user_type"), F.min("activity_date").alias("first_activity_date"),
                                          F.max("activity_date").alias("last_activity_date"))
    workspaces = current_rows(read_table(spark, base_dir, "workspace_snapshots"), ["workspace_id"]).select(
        "workspace_id", "workspace_name", "workspace_type", "state", "capacity_id", F.col("snapshot_date").alias("listed_date"))
    items = latest_per_key(item_entries(current_scans(read_table(spark, base_dir, "scan_results"))), ["item_id"],
                           [F.col("workspace_id"), F.col("item_kind"), F.col("pos")]).drop("pos")
    span = facts.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last")).where("first is not null")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("activity_date"))
    dimensions = {
        "dim_users": users,
        "dim_workspaces": with_inferred(workspaces, facts, "workspace_id", {"workspace_name": "workspace_name"}),
        "dim_capacities": with_inferred(capacity_attributes(spark, base_dir), facts, "capacity_id", {}),
        "dim_items": with_inferred(items, facts, "item_id", {"item_name": "item_name", "item_type": "item_type", "workspace_id": "workspace_id"}),
        "dim_dates": dates.select("activity_date", F.year("activity_date").alias("year"), F.month("activity_date").alias("month"),
                                  F.to_date(F.date_trunc("week", "activity_date")).alias("week_start"), (F.weekday("activity_date") + 1).alias("weekday")),
    }
    for name, rows in dimensions.items():
        rows.write.parquet(f"{folder}/{name}")


def name_tables(spark: SparkSession, folder: str, database: str, tables: Iterable[str] = MODEL_TABLES) -> None:
    """Let ``tables`` of ``database`` be those in ``folder``. Their rows change at
    once, and queries that still read the former ones end undisturbed."""
    for name in tables:
        if spark.catalog.databaseExists(database):
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        register_table(spark, database, name, f"{folder}/{name}")


def publish_reporting_model(spark: SparkSession, base_dir: str, output: str | None = None, database: str | None = None) -> DataFrame:
    """Publish activities and their dimensions as tables of ``database`` (by default a
    new one) and count their rows, and the members that only activities know.

    Each publication is written beside the former one under ``output`` and takes over
    its names when it is complete."""
    folder = f"{output.rstrip('/')}/{uuid.uuid4().hex}" if output else run_folder(spark, "reporting-model")
    database = database or "reporting_" + folder.rsplit("/", 1)[-1]
    build_model(spark, base_dir, folder)
    name_tables(spark, folder, database)
    counts = []
    for name in MODEL_TABLES:
        table = spark.table(f"`{database}`.`{name}`")
        inferred = F.count_if("inferred") if "inferred" in table.columns else F.lit(0).cast("long")
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count"), inferred.alias("inferred")).select(F.lit(name).alias("table_name"), "row_count", "inferred"))
    return reduce(DataFrame.unionByName, counts)


PUBLISH_REPORTING_MODEL_SQL = ACTIVITIES_CTE + """
, scanned AS (SELECT DISTINCT item_id AS id FROM (""" + SCAN_ITEMS_SQL + """) t),
members AS (
  SELECT 'dim_workspaces' AS t, workspace_id AS id, 1 AS listed FROM workspace_snapshots UNION ALL SELECT 'dim_workspaces', workspace_id, 0 FROM acts
  UNION ALL SELECT 'dim_capacities', capacity_id, 1 FROM capacity_snapshots UNION ALL SELECT 'dim_capacities', capacity_id, 0 FROM acts
  UNION ALL SELECT 'dim_items', id, 1 FROM scanned UNION ALL SELECT 'dim_items', item_id, 0 FROM acts),
known AS (SELECT t, id, max(listed) AS listed FROM members WHERE id IS NOT NULL GROUP BY 1, 2)
SELECT 'fact_activities' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS inferred FROM acts
UNION ALL SELECT 'dim_users', count(DISTINCT user_key), 0 FROM acts
UNION ALL SELECT 'dim_dates', date_diff('day', min(activity_date), max(activity_date)) + 1, 0 FROM acts
UNION ALL SELECT t, count(*), count(*) FILTER (listed = 0) FROM known GROUP BY t
"""
