"""Landing and curating the monitoring feeds.

* ``land_raw``: source documents kept unchanged as text, partitioned by feed
  and load date; a rerun of a (feed, date) replaces only that partition.
* ``load_activities``: the activity feed loaded in full once, then
  incrementally: each run rewrites only the days it touches (the days from
  the last loaded day minus a lookback, plus the days of late rows), merged
  with what those days already hold, one row per activity.
* the capacity region dimension, published with numeric coordinates by a
  whole-table overwrite that keeps columns added earlier.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlake.functions.columns import strict_double, utc_date
from tenantlake.operators.dedup import current_rows
from tenantlake.operators.tables import (Merge, in_partitions, merge_partitions, overwrite_table, path_exists, plan_merge,
                                         read_back, register_table, stored_dates)
from tenantlake.plans.activity import quarantine_reasons
from tenantlake.session import run_folder
from tenantlake.sources.tables import read_table

# --- the region dimension -------------------------------------------------------


def coordinate(c: str) -> F.Column:
    """Hand-typed coordinate text as DOUBLE: blanks trimmed and a single
    decimal comma read as a point; anything else not a decimal is NULL."""
    t = F.trim(F.col(c))
    one_comma = (F.length(t) - F.length(F.replace(t, F.lit(","), F.lit("")))) == 1
    t = F.when(one_comma & ~t.contains("."), F.replace(t, F.lit(","), F.lit("."))).otherwise(t)
    return strict_double(t)


def region_rows(region_sites: DataFrame) -> DataFrame:
    return region_sites.select(F.col("region_name").alias("region"), "continent",
                               coordinate("latitude").alias("latitude"),
                               coordinate("longitude").alias("longitude"), "location")


def publish_regions(spark: SparkSession, region_sites: DataFrame, path: str, database: str) -> DataFrame:
    """Overwrite the region dimension at ``path`` with this run's rows,
    allowing added columns, and publish it as table ``capacity_regions`` of
    ``database``. Returns that table."""
    overwrite_table(spark, region_rows(region_sites), path, merge_schema=True)
    return register_table(spark, database, "capacity_regions", path)


def publish_capacity_regions(spark: SparkSession, base_dir: str, output: str | None = None,
                             database: str | None = None) -> DataFrame:
    """Publish the capacity region dimension with numeric coordinates as table
    ``capacity_regions``, by default of a new database."""
    folder = output or run_folder(spark, "regions")
    database = database or "regions_" + folder.rstrip("/").rsplit("/", 1)[-1]
    published = publish_regions(spark, read_table(spark, base_dir, "region_sites"), f"{folder}/capacity_regions", database)
    return published.select("region", "continent", "latitude", "longitude", "location")


PUBLISH_CAPACITY_REGIONS_SQL = """
WITH t AS (SELECT region_name, continent, location, trim(latitude) AS la, trim(longitude) AS lo FROM region_sites),
f AS (SELECT region_name, continent, location,
             CASE WHEN length(la) - length(replace(la, ',', '')) = 1 AND NOT contains(la, '.') THEN replace(la, ',', '.') ELSE la END AS la,
             CASE WHEN length(lo) - length(replace(lo, ',', '')) = 1 AND NOT contains(lo, '.') THEN replace(lo, ',', '.') ELSE lo END AS lo
      FROM t)
SELECT region_name AS region, continent,
       CASE WHEN regexp_full_match(la, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(la AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(lo, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(lo AS DOUBLE) END AS longitude,
       location
FROM f
"""


def typed_region_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict numeric casts of the region coordinates with a count of the
    values that failed."""
    regions = read_table(spark, base_dir, "region_sites")
    lat, lon = strict_double("latitude"), strict_double("longitude")
    bad = ((F.col("latitude").isNotNull() & lat.isNull()).cast("int")
           + (F.col("longitude").isNotNull() & lon.isNull()).cast("int"))
    return regions.select("region_name", lat.alias("latitude"), lon.alias("longitude"),
                          bad.alias("bad_values"))


TYPED_REGION_ROWS_SQL = """
SELECT region_name,
       CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
       CAST(latitude IS NOT NULL AND NOT regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AS INTEGER)
       + CAST(longitude IS NOT NULL AND NOT regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AS INTEGER) AS bad_values
FROM region_sites
"""


def overwrite_merge_schema(spark: SparkSession, base_dir: str, output: str | None = None
                           ) -> DataFrame:
    """Write all capacity snapshots to a table, then overwrite it with the
    current capacities (without admins, with their continent): the table
    keeps the old columns, NULL in every row, followed by the new one."""
    path = output or f"{run_folder(spark, 'merge_schema')}/capacities"
    caps = read_table(spark, base_dir, "capacity_snapshots")
    overwrite_table(spark, caps, path, merge_schema=True)
    regions = read_table(spark, base_dir, "region_sites").select(
        F.col("region_name").alias("region"), "continent")
    current = (current_rows(caps, ["capacity_id"]).drop("admins")
               .join(F.broadcast(regions), "region", "left")
               .select(*[c for c in caps.columns if c != "admins"], "continent"))
    overwrite_table(spark, current, path, merge_schema=True)
    return spark.read.parquet(path)


OVERWRITE_MERGE_SCHEMA_SQL = """
SELECT c.capacity_id, c.snapshot_date, c.extracted_at, c.display_name, c.sku, c.region, c.state,
       CAST(NULL AS VARCHAR[]) AS admins, r.continent
FROM (SELECT *, row_number() OVER (PARTITION BY capacity_id ORDER BY snapshot_date DESC, extracted_at DESC) rn
      FROM capacity_snapshots) c LEFT JOIN region_sites r ON r.region_name = c.region
WHERE rn = 1
"""


# --- raw layer ------------------------------------------------------------------

#: Characters that end a line or mark an escape, and how raw files hold them.
_ESCAPES = [("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")]


def land_raw(documents: DataFrame, path: str) -> None:
    """Store ``feed, load_date, line`` documents as text, one per line,
    partitioned by feed and load date; reruns replace their partitions only. A
    line break within a document is written as ``\\n`` or ``\\r`` and a backslash
    twice, so :func:`read_raw` returns every document exactly."""
    line = F.col("line")
    for plain, written in _ESCAPES:
        line = F.replace(line, F.lit(plain), F.lit(written))
    (documents.select(line.alias("line"), "feed", "load_date")
     .hint("rebalance", "feed", "load_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "load_date").text(path))


RAW_SCHEMA = T.StructType([T.StructField("line", T.StringType()),
                           T.StructField("feed", T.StringType()),
                           T.StructField("load_date", T.DateType())])


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The documents that :func:`land_raw` stored, exactly as they were."""
    # Split at escaped backslashes, so that none of them is taken for an escape.
    part = lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    line = F.array_join(F.transform(F.split("line", r"\\\\"), part), "\\")
    return (spark.read.schema(RAW_SCHEMA).text(path)
            .select("feed", "load_date", F.when(F.col("line").contains("\\"), line).otherwise(F.col("line")).alias("line")))


def landed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    scans = read_table(spark, base_dir, "scan_results").select(
        F.lit("scan").alias("feed"), utc_date("scanned_at").alias("load_date"),
        F.col("payload").alias("line"))
    api = read_table(spark, base_dir, "api_responses").select(
        F.concat(F.lit("api_"), F.col("request_kind")).alias("feed"),
        utc_date("fetched_at").alias("load_date"), F.col("body").alias("line"))
    return scans.unionByName(api)


def land_raw_feeds(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Land scan documents and API pages raw, then read them back."""
    path = output or f"{run_folder(spark, 'raw')}/raw"
    land_raw(landed_documents(spark, base_dir), path)
    return read_raw(spark, path)


LAND_RAW_FEEDS_SQL = """
SELECT 'scan' AS feed, CAST(timezone('UTC', scanned_at) AS DATE) AS load_date, payload AS line FROM scan_results
UNION ALL
SELECT 'api_' || request_kind, CAST(timezone('UTC', fetched_at) AS DATE), body FROM api_responses
"""


# --- incremental activity load ----------------------------------------------------

ACTIVITY_COLUMNS = ["activity_id", "activity_date", "creation_time", "extracted_at", "activity",
                    "user_id", "user_type", "workspace_id", "workspace_name", "capacity_id",
                    "item_id", "item_name", "item_type", "is_success", "details"]
#: Leading digits of an activity id that name its bucket in the index of days.
BUCKET_DIGITS = 1


def _index_days(rows: DataFrame, path: str) -> None:
    """Add the day of every activity to the index at ``path``, in a folder for
    the first digits of the ids. Repeated entries do no harm."""
    bucket = F.lower(F.substring("activity_id", 1, BUCKET_DIGITS)).alias("bucket")
    (rows.select("activity_id", "activity_date", bucket).repartition("bucket")
     .write.mode("append").partitionBy("bucket").parquet(path))


def indexed_days(batch: DataFrame, path: str, known: Collection = ()) -> DataFrame:
    """``activity_date`` of every day but the ``known`` ones under which an activity of
    ``batch`` was ever stored. Only the index buckets that its ids fall into are read.
    Ids are compared by digest: should two ever agree, a day too many is found."""
    spark = batch.sparkSession
    bucket = F.lower(F.substring("activity_id", 1, BUCKET_DIGITS))
    buckets = [r[0] for r in batch.select(bucket).distinct().collect()]
    index = spark.read.schema("activity_id string, activity_date date, bucket string").parquet(path)
    digest = F.xxhash64("activity_id").alias("digest")
    others = index.where(F.col("bucket").isin(buckets) & ~in_partitions("activity_date", known)).select(digest, "activity_date")
    return others.join(batch.select(digest), "digest", "left_semi").select("activity_date").distinct()


def merge_activities(spark: SparkSession, batch: DataFrame, table: str, quarantine: str,
                     lookback_days: int = 2) -> Merge:
    """Plan the load of one landed batch of the activity feed into the curated
    table at ``table`` (partitioned by ``activity_date``).

    Rows breaking a load rule go to ``quarantine`` at once, once each however
    often they are loaded. The first load takes everything. Later ones replace
    the days from the last loaded day minus ``lookback_days``, the days of the
    batch, and the days under which its activities are stored: an activity whose
    time was corrected moves. An index beside the table tells these days, so that
    no load reads the ids of the whole history. It is written ahead of the table
    and never misses a stored activity."""
    checked = quarantine_reasons(batch)
    bad = checked.where(F.col("reason").isNotNull()).withColumn("extracted_date", utc_date("extracted_at"))
    if not bad.isEmpty():
        merge_partitions(spark, bad, quarantine, "extracted_date", DataFrame.distinct)
    rows = (checked.where(F.col("reason").isNull()).withColumn("activity_date", utc_date("creation_time"))
            .select(*ACTIVITY_COLUMNS))
    index = f"{table.rstrip('/')}_days"

    def other_days(new: DataFrame, stored: DataFrame, own: Collection) -> set:
        if not path_exists(spark, index):  # a table from before it had an index
            _index_days(stored, index)
        loaded = stored_dates(spark, table, "activity_date") - {None}
        from_day = max(loaded, default=dt.date.max) - dt.timedelta(days=lookback_days)
        recent = {d for d in loaded if d >= from_day}
        return recent | {r[0] for r in indexed_days(new, index, recent | set(own)).collect()}

    merge = plan_merge(rows, table, ["activity_id"], "activity_date", other_days)
    _index_days(merge.batch, index)
    return merge


def load_activities(spark: SparkSession, batch: DataFrame, table: str, quarantine: str,
                    lookback_days: int = 2) -> None:
    """Load one landed batch of the activity feed (see :func:`merge_activities`)."""
    merge_activities(spark, batch, table, quarantine, lookback_days).write()


def load_activities_incremental(spark: SparkSession, base_dir: str, runs: int = 4,
                                lookback_days: int = 2, output: str | None = None) -> DataFrame:
    """Load the landed activity feed as a first full run followed by
    ``runs - 1`` incremental runs split by extraction time, and return the
    curated table. However the feed is split, the result is the same."""
    out = output or run_folder(spark, "activities")
    log = read_table(spark, base_dir, "activity_log")
    bounds = log.select(F.min("extracted_at"), F.max("extracted_at")).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        cuts = []
    else:
        step = (hi - lo) / runs
        cuts = [lo + step * i for i in range(1, runs)]
    edges = [None, *cuts, None]
    for a, b in zip(edges, edges[1:]):
        cond = F.lit(True)
        if a is not None:
            cond = cond & (F.col("extracted_at") >= F.lit(a))
        if b is not None:
            cond = cond & (F.col("extracted_at") < F.lit(b))
        load_activities(spark, log.where(cond), f"{out}/activities", f"{out}/quarantine",
                        lookback_days)
    table = read_back(spark, f"{out}/activities", log.withColumn("activity_date", utc_date("creation_time")).select(*ACTIVITY_COLUMNS).schema)
    return table.select(*ACTIVITY_COLUMNS)


LOAD_ACTIVITIES_INCREMENTAL_SQL = """
SELECT activity_id, CAST(timezone('UTC', creation_time) AS DATE) AS activity_date, creation_time,
       extracted_at, activity, user_id, user_type, workspace_id, workspace_name, capacity_id, item_id,
       item_name, item_type, is_success, details
FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY extracted_at DESC) rn
      FROM activity_log) t WHERE rn = 1
"""
