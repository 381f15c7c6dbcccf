"""Session helpers: a tuned session for development and tests, and the shared
work folder every writing job uses."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tenantlake",
                  shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings these jobs assume: UTC session time zone,
    adaptive execution (partition coalescing and skew-join splitting) and
    no web UI.

    ``checkpoint_dir`` names the shared folder for checkpoints and
    intermediate tables. Without it the session keeps the folder its cluster
    configures; a local master gets a fresh temporary one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir is None and (master or "").startswith("local"):
        checkpoint_dir = tempfile.mkdtemp(prefix="tenantlake-")
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Dates of timestamps are UTC dates throughout; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir`` or the checkpoint folder set
    on its context. A session with neither uses a folder in its warehouse,
    which every executor reaches too.
    """
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_CONF, None) or (
        current.get() if current.isDefined()
        else spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tenantlake-work")
    if not current.isDefined():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """The path of a new folder under the shared root for one run of ``job``.
    Spark's writers create it where the shared storage is."""
    return f"{shared_root(spark)}/tenantlake-runs/{job}/{uuid.uuid4().hex}"


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors, once for each Spark context. Python
    tasks then find it even where it is not installed."""
    context = spark.sparkContext
    if not getattr(context, "_has_tenantlake", False):
        package = Path(__file__).resolve().parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tenantlake-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        context._has_tenantlake = True
