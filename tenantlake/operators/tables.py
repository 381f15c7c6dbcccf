"""Writing curated tables: partition overwrites, whole-table overwrites that
keep old columns, and provisioning tables from declared DDL."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlake.operators.dedup import latest_per_key
from tenantlake.session import run_folder, shared_root


#: How folder names write a partition value that is NULL.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Up to so many ids or digests (about 100 MB) go to every task.
BROADCAST_ROWS = 2_000_000
#: A partition with more files than this is written anew in files of the usual size.
MOST_FILES = 16


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                     fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df`` (dynamic overwrite), so a rerun of a date
    replaces that date and leaves the others alone.

    Rows are rebalanced on the partition columns: adaptive execution splits
    a large partition value (a busy day) over several tasks and merges small
    ones, so no value goes through a single task and files stay sized."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def read_back(spark: SparkSession, path: str, schema: T.StructType,
              fmt: str = "parquet") -> DataFrame:
    """Read a written table with a known schema (partition columns
    included), so an empty table still has its columns."""
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, asked of its file system. Any
    failure but a missing path is an error, never taken for an empty table."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def stored_dates(spark: SparkSession, path: str, partition: str) -> set[dt.date | None]:
    """The dates that the table at ``path`` has a partition for, from its folder names."""
    if not path_exists(spark, path):
        return set()
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    names = [f.getPath().getName() for f in location.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(location)]
    values = [n.removeprefix(f"{partition}=") for n in names if n.startswith(f"{partition}=")]
    return {None if v == NO_VALUE else dt.date.fromisoformat(v) for v in values}


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None before its first load."""
    return read_back(spark, path, schema) if path_exists(spark, path) else None


def kept_aside(rows: DataFrame) -> DataFrame:
    """``rows`` written once to a new folder in the shared work folder and read
    from there, so that a table they come from can be replaced and a lost executor
    costs nothing."""
    path = run_folder(rows.sparkSession, "kept-aside")
    rows.write.parquet(path)
    return read_back(rows.sparkSession, path, rows.schema)


def few_ids(ids: DataFrame) -> DataFrame:
    """The distinct ``ids`` stored once, to be sent to every task if they are few
    enough. A join with them then leaves the rows of the other side, such as whole
    texts, where they are."""
    stored = kept_aside(ids.distinct())
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def in_partitions(column: str, values: Collection) -> F.Column:
    """Whether a partition column has one of ``values``, None among them."""
    known = F.col(column).isin(sorted(v for v in values if v is not None))
    return known | F.col(column).isNull() if None in values else known


def empty_dates(spark: SparkSession, path: str, schema: T.StructType, partition: str, dates: Iterable) -> None:
    """Leave these partitions of the table at ``path`` without rows."""
    columns = T.StructType([f for f in schema if f.name != partition])
    for date in dates:
        folder = f"{path}/{partition}={NO_VALUE if date is None else date}"
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(folder)


def replace_dates(rows: DataFrame, path: str, partition: str, dates: Collection) -> None:
    """Make ``rows`` all that the table at ``path`` holds for ``dates``. A stored
    date for which there are no rows now is emptied, not left as it was."""
    spark = rows.sparkSession
    stored = stored_dates(spark, path, partition) & set(dates)
    write_partitions(rows, path, [partition])
    if stored:
        empty_dates(spark, path, rows.schema, partition, stored - {r[0] for r in rows.select(partition).distinct().collect()})


@dataclass
class Merge:
    """A batch merged with what a table holds, ready to be written. Only the rows of
    keys that occur more than once, in the table or the batch, had to be compared:
    ``compared`` has them all, marked ``__stored`` where the table holds them."""

    batch: DataFrame
    rows: DataFrame
    path: str
    keys: Sequence[str]
    partition: str
    compared: DataFrame
    emptied: Collection = ()

    @cached_property
    def _counts(self) -> tuple[int, int]:
        keys = (self.compared.groupBy(*self.keys).agg(F.max("__stored").alias("stored"), F.min("__stored").alias("only"),
                                                      F.count_if(~F.col("__stored")).alias("brought"))
                .agg(F.count_if(~F.col("stored")), F.count_if(F.col("stored") & ~F.col("only")), F.sum("brought")).first())
        return self.batch.count() - (keys[2] or 0) + keys[0], keys[1]

    @property
    def added(self) -> int:
        """Keys that the table did not hold."""
        return self._counts[0]

    @property
    def replaced(self) -> int:
        """Keys of the batch that the table held already."""
        return self._counts[1]

    def write(self) -> None:
        """Store the merged rows. The partitions they replace are removed only when
        all new files are complete."""
        (self.rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition).parquet(self.path))
        empty_dates(self.rows.sparkSession, self.path, self.rows.schema, self.partition, self.emptied)


def _crowded(table: DataFrame, partition: str, values: Collection) -> bool:
    """Whether one of these partitions has so many files that they should be joined."""
    folders = {f"{partition}={NO_VALUE if v is None else v}" for v in values}
    files = Counter(f.rsplit("/", 2)[-2] for f in table.inputFiles())
    return any(files[folder] > MOST_FILES for folder in folders)


def plan_merge(batch: DataFrame, path: str, keys: Sequence[str], partition: str,
               also: Callable[[DataFrame, DataFrame, Collection], Collection] | None = None) -> Merge:
    """Merge ``batch`` into the table at ``path``, one row per key: the one of
    greatest ``extracted_at``, nulls among the keys being equal. Nothing is written
    to the table yet.

    Only the partitions that the batch touches are read and later replaced. Where a
    key may be stored under another partition than its new row's, ``also`` names
    those too, from the batch, the stored table and the batch's own partitions.

    Most keys occur once. Their rows are told by a digest of the key and pass
    unchanged: stored ones go from file to file, new ones are only brought together
    by partition. The others are compared with each other."""
    spark, newest = batch.sparkSession, [F.col("extracted_at").desc()]
    table = stored_rows(spark, path, batch.schema)
    batch = kept_aside(batch)  # it is read several times, mostly in few columns
    held, touched = None, set()
    everything = batch.withColumn("__stored", F.lit(False))
    if table is not None:
        touched = {r[0] for r in batch.select(partition).distinct().collect()}
        touched |= set(also(batch, table, touched) if also else ())
        held = table.where(in_partitions(partition, touched))
        everything = held.withColumn("__stored", F.lit(True)).unionByName(everything)
    digest = F.xxhash64(*keys)
    repeated = few_ids(everything.groupBy(digest.alias("__digest")).count().where("count > 1").select("__digest"))
    of_repeated = lambda rows, how: rows.join(repeated, digest == F.col("__digest"), how)
    compared = kept_aside(of_repeated(everything, "left_semi"))
    winners = latest_per_key(compared, keys, newest)
    emptied = set()
    if partition not in keys:  # rows may have moved and left nothing behind
        days = lambda rows: {r[0] for r in rows.select(partition).distinct().collect()}
        emptied = days(compared.where("__stored")) - days(winners)
        if emptied:
            emptied -= days(of_repeated(everything.where(in_partitions(partition, emptied)), "left_anti"))
    fresh = of_repeated(batch, "left_anti").unionByName(winners.drop("__stored")).hint("rebalance", partition)
    if held is None:
        return Merge(batch, fresh, path, keys, partition, compared)
    kept = of_repeated(held, "left_anti")
    if _crowded(table, partition, touched):
        kept = kept.hint("rebalance", partition)
    return Merge(batch, kept.unionByName(fresh), path, keys, partition, compared, emptied)


def merge_partitions(spark: SparkSession, rows: DataFrame, path: str, partition: str,
                     merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``rows`` into the table at ``path``, partitioned by ``partition``:
    the partitions they touch become ``merge`` of their stored rows and the new
    ones together. The result is checkpointed before it replaces what it read,
    and a rerun changes nothing."""
    stored = stored_rows(spark, path, rows.schema)
    if stored is not None:
        touched = [r[0] for r in rows.select(partition).distinct().collect()]
        rows = stored.where(in_partitions(partition, touched)).unionByName(rows)
    shared_root(spark)
    write_partitions(merge(rows).checkpoint(), path, [partition])


def overwrite_table(spark: SparkSession, df: DataFrame, path: str, merge_schema: bool = True,
                    fmt: str = "parquet") -> None:
    """Replace every row of the table at ``path`` with ``df``.

    With ``merge_schema``, columns the table had and ``df`` lacks are kept
    (NULL in every row, in their old order) and new columns follow them, as
    a schema-merging overwrite does. Only the old schema is read, never the
    old rows. A column whose type changes is an error, not a coercion.
    """
    old = spark.read.format(fmt).load(path).schema if merge_schema and path_exists(spark, path) else None
    if old is not None:
        new_types = {f.name: f.dataType for f in df.schema.fields}
        for f in old.fields:
            if f.name in new_types and new_types[f.name] != f.dataType:
                raise TypeError(f"column {f.name!r} is {f.dataType.simpleString()} in the "
                                f"table but {new_types[f.name].simpleString()} in the new rows")
        cols = [F.col(f.name) if f.name in new_types else F.lit(None).cast(f.dataType).alias(f.name)
                for f in old.fields]
        old_names = set(old.fieldNames())
        cols += [F.col(n) for n in df.columns if n not in old_names]
        df = df.select(*cols)
    df.write.mode("overwrite").format(fmt).save(path)


def register_table(spark: SparkSession, database: str, name: str, path: str) -> DataFrame:
    """Make the table stored at ``path`` readable by SQL as ``database.name``,
    with the columns and partitions it has now. Its files stay where they are."""
    table = f"`{database}`.`{name}`"
    stored = spark.read.parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    known = set(spark.table(table).columns)
    added = [f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema if f.name not in known]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


#: The start of a CREATE TABLE statement and the name it creates, plain or in
#: backticks. A name with a database before it creates another table.
_CREATE = r"(?i)^\s*create\s+table\s+(?:if\s+not\s+exists\s+)?(`[^`]+`|[A-Za-z0-9_]+)(?![A-Za-z0-9_`]|\s*\.)"


def ddl_accepted_column(table: str, create_sql: str) -> F.Column:
    """Whether the statement in column ``create_sql`` creates exactly the table
    named in column ``table``; letter case and backticks make no difference."""
    name = F.translate(F.regexp_extract(F.col(create_sql), _CREATE, 1), "`", "")
    return F.coalesce((F.lower(name) == F.lower(F.col(table))) & (name != ""), F.lit(False))


def ensure_tables(spark: SparkSession, definitions: Iterable[tuple[str, str]], database: str,
                  location: str | None = None) -> list[tuple[str, str]]:
    """Create the declared tables missing from ``database``; existing tables
    (names compare case-insensitively, as the catalog does) keep their schema
    and rows. Only statements that create exactly the declared table run, by the
    same rule as :func:`ddl_accepted_column`. Returns ``(table, action)`` with action create, exists or rejected."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    present = {t.tableName.lower() for t in spark.sql(f"SHOW TABLES IN `{database}`").collect()}
    actions = []
    for table, create_sql in definitions:
        created = re.match(_CREATE, create_sql or "")
        if not table or not created or created[1].strip("`").lower() != table.lower():
            actions.append((table, "rejected"))
            continue
        if table.lower() in present:
            actions.append((table, "exists"))
            continue
        spark.sql(f"{create_sql[:created.start(1)]}`{database}`.`{created[1].strip('`')}`{create_sql[created.end(1):]}")
        present.add(table.lower())
        actions.append((table, "create"))
    return actions

