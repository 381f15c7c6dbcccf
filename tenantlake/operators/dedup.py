"""Keeping one row per key: the latest extraction of an event or snapshot.

Landed feeds repeat rows (page retries) and re-extract them later (lookback
windows, reruns of a snapshot date). Every curated view starts from one row
per key. ``latest_per_key`` does it with a ``row_number`` filter, which Spark
turns into a partial top-1 per task (``WindowGroupLimit``) before the shuffle,
so copies are dropped map-side and a key never needs more than one row in
flight after the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.functions.columns import col_or, user_key, utc_date

_RN = "__rn"


def latest_per_key(df: DataFrame, keys: Sequence[str | Column],
                   order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (give descending
    columns for "greatest"). NULL keys group together."""
    w = Window.partitionBy(*[col_or(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def distinct_activities(activity_log: DataFrame) -> DataFrame:
    """One row per ``activity_id``: its row with the greatest ``extracted_at``
    (rows equal in both are identical copies)."""
    return latest_per_key(activity_log, ["activity_id"], [F.col("extracted_at").desc()])


def with_activity_keys(activities: DataFrame) -> DataFrame:
    """Adds ``user_key`` and ``activity_date`` (UTC date of creation)."""
    return activities.withColumns({
        "user_key": user_key("user_id"),
        "activity_date": utc_date("creation_time"),
    })


def snapshot_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and snapshot date: the latest extraction of that date,
    so a rerun of a date replaces it. NULL key parts compare equal."""
    return latest_per_key(df, [*keys, "snapshot_date"], [F.col("extracted_at").desc()])


def current_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row at its greatest snapshot date, then extraction."""
    return latest_per_key(df, keys, [F.col("snapshot_date").desc(),
                                     F.col("extracted_at").desc()])


def rows_at_latest_date(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the table's greatest snapshot date, one per key (latest
    extraction). The greatest date is a one-row aggregate that is joined
    back, so the filter stays on the executors."""
    latest = df.agg(F.max("snapshot_date").alias("__latest"))
    at = df.join(F.broadcast(latest), F.col("snapshot_date") == F.col("__latest")).drop("__latest")
    return latest_per_key(at, keys, [F.col("extracted_at").desc()])
