"""Reading the landed tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlake.session import use_utc


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``base_dir``.

    Only the columns a job selects are read and its filters reach the
    Parquet scan, so jobs read through this rather than caching tables.
    """
    use_utc(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
