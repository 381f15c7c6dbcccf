"""Monitoring tables that can be shared without naming people.

Every account is replaced by a keyed digest. It is the same in all tables, so they join
as before, and who doesn't know the secret can't find the account behind it by trying
names."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.columns import user_key, utc_date
from tenantlake.operators.dedup import distinct_activities, snapshot_rows
from tenantlake.plans.activity import ACTIVITIES_CTE, quarantine_reasons
from tenantlake.plans.curation import ACTIVITY_COLUMNS
from tenantlake.plans.reporting_model import name_tables
from tenantlake.plans.scans import SCAN_ACCESS_RIGHTS_SQL, scan_access_rights
from tenantlake.plans.snapshots import flatten_refreshables
from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table

#: The published tables and the column of each that holds pseudonyms.
SHARED_TABLES = {"activities": "user_id", "capacity_admins": "admin", "refreshables": "configured_by", "access_rights": "identifier"}
#: Free text that may name people.
_NAMING = ["workspace_name", "details"]


def pseudonym(account: str | Column, secret: str) -> Column:
    """The digest that stands for an account, whatever its case and the blanks around
    it. Without an account there is none."""
    key = user_key(account)
    return F.when(key != "", F.sha2(F.concat(F.lit(f"{secret}/"), key), 256))


def shared_feeds(spark: SparkSession, base_dir: str, secret: str) -> dict[str, DataFrame]:
    """The curated tables by name, accounts replaced and naming columns left out."""
    log = quarantine_reasons(read_table(spark, base_dir, "activity_log")).where("reason is null")
    activities = distinct_activities(log).withColumn("activity_date", utc_date("creation_time"))
    capacities = snapshot_rows(read_table(spark, base_dir, "capacity_snapshots"), ["capacity_id"])
    refreshables = snapshot_rows(read_table(spark, base_dir, "refreshables"), ["item_id"])
    tables = {
        "activities": activities.select([c for c in ACTIVITY_COLUMNS if c not in _NAMING]),
        "capacity_admins": capacities.select("capacity_id", "snapshot_date", F.explode("admins").alias("admin")),
        "refreshables": flatten_refreshables(refreshables, "configured_by"),
        "access_rights": scan_access_rights(spark, base_dir),
    }
    tables = {name: rows.withColumn(SHARED_TABLES[name], pseudonym(SHARED_TABLES[name], secret)) for name, rows in tables.items()}
    return tables | {"capacity_admins": tables["capacity_admins"].where("admin is not null").distinct()}


def publish_pseudonymised_feeds(spark: SparkSession, base_dir: str, secret: str = "example", output: str | None = None,
                                database: str | None = None) -> DataFrame:
    """Publish activities, capacity administrators, refreshables and access rights as
    tables of ``database`` (by default a new one), with pseudonyms in place of accounts,
    and count the rows of each pseudonym. A further run replaces the tables' rows.

    Whoever knows ``secret`` can test whether a name is in the tables: keep it apart from
    them, and change it to break the link with tables published before."""
    folder = f"{output.rstrip('/')}/{uuid.uuid4().hex}" if output else run_folder(spark, "shared-feeds")
    database = database or "shared_" + folder.rsplit("/", 1)[-1]
    for name, rows in shared_feeds(spark, base_dir, secret).items():
        rows.write.parquet(f"{folder}/{name}")
    name_tables(spark, folder, database, SHARED_TABLES)
    counts = [spark.table(f"`{database}`.`{name}`").where(F.col(column).isNotNull()).groupBy(F.col(column).alias("pseudonym"))
              .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "pseudonym", "row_count")
              for name, column in SHARED_TABLES.items()]
    return reduce(DataFrame.unionByName, counts)


PUBLISH_PSEUDONYMISED_FEEDS_SQL = ACTIVITIES_CTE + """
, latest AS (SELECT capacity_id, snapshot_date, admins FROM (SELECT *, row_number() OVER (
               PARTITION BY capacity_id, snapshot_date ORDER BY extracted_at DESC) AS rn FROM capacity_snapshots) t WHERE rn = 1),
admins AS (SELECT DISTINCT capacity_id, snapshot_date, lower(trim(a)) AS account
           FROM (SELECT capacity_id, snapshot_date, unnest(admins) AS a FROM latest) t),
owners AS (SELECT configured_by FROM (SELECT *, row_number() OVER (
             PARTITION BY item_id, snapshot_date ORDER BY extracted_at DESC) AS rn FROM refreshables) t WHERE rn = 1),
found AS (SELECT 'activities' AS table_name, user_key AS account FROM acts UNION ALL SELECT 'capacity_admins', account FROM admins
          UNION ALL SELECT 'refreshables', lower(trim(configured_by)) FROM owners
          UNION ALL SELECT 'access_rights', identifier FROM (""" + SCAN_ACCESS_RIGHTS_SQL + """) r)
SELECT table_name, sha256('example/' || account) AS pseudonym, count(*) AS row_count FROM found WHERE account <> '' GROUP BY 1, 2
"""
