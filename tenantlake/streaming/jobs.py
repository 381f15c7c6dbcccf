"""Structured Streaming forms of the activity and workspace feeds.

The landed tables are replayed into a landing folder in extraction order and
read back with the file stream source, one landed chunk per micro-batch. Each job keeps its landing, its table and its progress in
``folder``. Called again with the same folder, it lands what is new, resumes
after the last finished micro-batch, and neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.columns import utc_date
from tenantlake.operators.tables import path_exists
from tenantlake.session import run_folder, use_utc
from tenantlake.sources.tables import read_table
from tenantlake.streaming.sinks import (land_in_order, run_stream, upsert_by_bucket,
                                        upsert_by_partition)

FIRST_SEEN_COLUMNS = ["activity_id", "creation_time", "first_extracted_at", "activity", "user_id",
                      "workspace_id", "item_id"]


def replay(spark: SparkSession, landed: DataFrame, folder: str, chunks: int, shape: Callable[[DataFrame], DataFrame],
           batch: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Pass ``landed``, read as a stream and given its ``shape``, to ``batch`` in
    extraction order. Each chunk of the landing is one micro-batch, whatever its
    number of files, so no row of it can overtake an earlier one."""
    use_utc(spark)
    landing = f"{folder}/landing"

    def process() -> None:
        stream = spark.readStream.schema(landed.schema).parquet(landing)
        run_stream(shape(stream), batch, f"{folder}/checkpoint", mode)

    if path_exists(spark, landing):  # a stopped run may have landed a chunk without reading it
        process()
    land_in_order(landed, "extracted_at", landing, chunks, process)


def stream_activities_dedup(spark: SparkSession, base_dir: str, folder: str | None = None,
                            chunks: int = 4) -> DataFrame:
    """Replay the activity feed as a stream in landing order and keep an
    append-only table holding each activity once, from its earliest-arriving row.

    Each micro-batch adds its activities that no earlier one had, in a partition
    of its own: a repeated batch replaces what it wrote. Of the stored rows only
    the ids are read. A re-extraction is recognised however late it comes."""
    folder = folder or run_folder(spark, "stream_dedup")
    table = f"{folder}/activities"

    def append(batch: DataFrame, number: int) -> None:
        first = (batch.groupBy("activity_id")
                 .agg(F.min_by(F.struct(*batch.columns), "extracted_at").alias("row")).select("row.*")
                 .withColumnRenamed("extracted_at", "first_extracted_at").select(*FIRST_SEEN_COLUMNS))
        session = batch.sparkSession
        if path_exists(session, table):
            earlier = session.read.schema("activity_id string, batch long").parquet(table).where(F.col("batch") < number)
            first = first.join(earlier.select("activity_id"), "activity_id", "left_anti")
        first.write.mode("overwrite").parquet(f"{table}/batch={number}")

    replay(spark, read_table(spark, base_dir, "activity_log"), folder, chunks, lambda stream: stream, append)
    return spark.read.parquet(table).select(*FIRST_SEEN_COLUMNS)


STREAM_ACTIVITIES_DEDUP_SQL = """
SELECT activity_id, creation_time, extracted_at AS first_extracted_at, activity, user_id,
       workspace_id, item_id
FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY extracted_at) rn
      FROM activity_log) t WHERE rn = 1
"""

WORKSPACE_STATE_COLUMNS = ["workspace_id", "snapshot_date", "extracted_at", "workspace_name",
                           "workspace_type", "state", "capacity_id"]


def stream_current_workspaces(spark: SparkSession, base_dir: str, folder: str | None = None,
                              chunks: int = 4, buckets: int = 8) -> DataFrame:
    """Maintain each workspace's current row from workspace extractions read
    as a stream: every micro-batch upserts into a keyed table, and an older
    snapshot date arriving late never replaces a newer one. An extraction lists
    all workspaces, so it touches every one of the ``buckets``."""
    folder = folder or run_folder(spark, "stream_workspaces")
    table = f"{folder}/current"
    prefer = [F.col("snapshot_date").desc(), F.col("extracted_at").desc()]
    replay(spark, read_table(spark, base_dir, "workspace_snapshots"), folder, chunks, lambda stream: stream.select(*WORKSPACE_STATE_COLUMNS),
           lambda batch, _: upsert_by_bucket(batch.sparkSession, batch, table, ["workspace_id"], prefer, buckets))
    return spark.read.parquet(table).select(*WORKSPACE_STATE_COLUMNS)


STREAM_CURRENT_WORKSPACES_SQL = """
SELECT workspace_id, snapshot_date, extracted_at, workspace_name, workspace_type, state, capacity_id
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY snapshot_date DESC, extracted_at DESC) rn
      FROM workspace_snapshots) t WHERE rn = 1
"""


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def hourly_counts(events: DataFrame) -> DataFrame:
    """Distinct activities per workspace and UTC hour, for a stream or a
    table: a stateful de-duplication on (activity, workspace, hour), then a
    count per window."""
    hour = F.date_trunc("hour", "creation_time").alias("window_start")
    return (events.select("activity_id", "workspace_id", hour)
            .dropDuplicates(["activity_id", "workspace_id", "window_start"])
            .groupBy("workspace_id", "window_start")
            .agg(F.count(F.lit(1)).alias("activities")))


def stream_hourly_activity_counts(spark: SparkSession, base_dir: str, folder: str | None = None,
                                  chunks: int = 4) -> DataFrame:
    """Activities per workspace and UTC hour from the activity feed read as a
    stream. Each window counts distinct activities; late rows revise their
    window. The counts are upserted into a table partitioned by day, of which a
    micro-batch rewrites only the days it changes. The state that recognises
    repeated activities is kept in RocksDB, off the JVM heap."""
    folder = folder or run_folder(spark, "stream_hourly")
    table = f"{folder}/hourly"
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    replay(spark, read_table(spark, base_dir, "activity_log"), folder, chunks, hourly_counts,
           lambda batch, _: upsert_by_partition(batch, table, "day", utc_date("window_start"),
                                                ["workspace_id", "window_start"], [F.col("activities").desc()]), "update")
    return spark.read.parquet(table).select("workspace_id", "window_start", "activities")


STREAM_HOURLY_ACTIVITY_COUNTS_SQL = """
SELECT workspace_id, date_trunc('hour', timezone('UTC', creation_time)) AT TIME ZONE 'UTC' AS window_start,
       count(DISTINCT activity_id) AS activities
FROM activity_log GROUP BY 1, 2
"""
