"""Landing replay and keyed upsert sinks for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions.columns import utc_date
from tenantlake.operators.dedup import latest_per_key
from tenantlake.operators.tables import merge_partitions, path_exists


#: Rows of a landed chunk, about.
CHUNK_ROWS = 50_000_000


def land_in_order(df: DataFrame, order_col: str, path: str, chunks: int = 4,
                  landed_chunk: Callable[[], None] = lambda: None) -> None:
    """Append the rows of ``df`` that the landing folder ``path`` does not hold
    yet, in ``chunks`` or more successive writes of increasing ``order_col`` ranges of
    about equal size, and call ``landed_chunk`` after each. The files of one write are
    in no order, so a stream that needs the order must read each chunk as a whole
    before the next one lands. A stopped landing goes
    on where it was when called again. Rows may arrive late: every date for which
    ``df`` has more rows than have landed is compared row by row."""
    spark = df.sparkSession
    if path_exists(spark, path):
        landed, day = spark.read.schema(df.schema).parquet(path), utc_date(order_col)
        per_day = lambda rows: dict(tuple(r) for r in rows.where(F.col(order_col).isNotNull()).groupBy(day).count().collect())
        held = per_day(landed)
        grown = day.isin(sorted(d for d, n in per_day(df).items() if n > held.get(d, 0)))
        df = df.where(grown).exceptAll(landed.where(grown))
    rows = df.where(F.col(order_col).isNotNull()).count()
    if not rows:
        return
    chunks = max(chunks, -(-rows // CHUNK_ROWS))
    shares = [k / chunks for k in range(1, chunks)]
    edges = sorted(set(df.select(F.percentile_approx(order_col, shares)).first()[0])) if shares else []
    for begin, end in zip([None, *edges], [*edges, None]):
        part = df if begin is None else df.where(F.col(order_col) >= F.lit(begin))
        part = part if end is None else part.where(F.col(order_col) < F.lit(end))
        part.write.mode("append").parquet(path)
        landed_chunk()


def upsert_by_partition(changes: DataFrame, path: str, partition: str, value: Column,
                        keys: Sequence[str], prefer: Sequence[Column]) -> None:
    """Upsert ``changes`` into the keyed table at ``path``, partitioned by
    ``value`` under the name ``partition``, which must follow from the keys.

    Only the partitions that the changes touch are read, merged (per key the
    first row by ``prefer``, NULL keys equal) and overwritten. Replaying a batch
    gives the same table, which makes the sink safe under restarts."""
    merge_partitions(changes.sparkSession, changes.withColumn(partition, value), path, partition,
                     lambda rows: latest_per_key(rows, list(keys), list(prefer)))


def upsert_by_bucket(spark: SparkSession, changes: DataFrame, path: str, keys: Sequence[str],
                     prefer: Sequence[Column], buckets: int = 64) -> None:
    """Upsert into a table partitioned by a hash of its keys. Choose ``buckets``
    so that a batch touches few of them; it must not change for a table."""
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    upsert_by_partition(changes, path, "bucket", bucket, keys, prefer)


def run_stream(stream: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint: str,
               mode: str = "append") -> None:
    """Pass all available rows of ``stream`` to ``batch`` in micro-batches. The
    progress is kept at ``checkpoint``; a stopped run repeats its last batch."""
    (stream.writeStream.outputMode(mode).foreachBatch(batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
