"""Time-ordered operators written so that one hot key (an automation account
holding a large share of all rows) never lands in a single task.

* ``sessionize`` splits each key's timeline into fixed chunks; rows are only
  ordered inside a (key, chunk) partition, and the chunk boundaries are
  stitched with a window over per-chunk summaries (a few rows per key).
* ``rolling_distinct`` and ``trailing_baseline`` replace range windows over a
  key with a bounded fan-out of each (key, day) row to the days it
  contributes to, followed by ordinary partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
               chunk_seconds: int = 300) -> DataFrame:
    """Sessions per ``key``: a new one starts when the gap to the previous
    event exceeds ``gap_seconds`` (an equal gap continues the session).

    ``chunk_seconds`` bounds the rows one task orders: a key's events are
    sorted only within a chunk, whatever the key's total volume.

    Returns ``key, session_start, session_end, activities``.
    """
    gap = gap_seconds * 1_000_000
    e = (events.select(F.col(key).alias("k"), F.col(ts).alias("t"))
         .withColumn("us", F.unix_micros("t"))
         .withColumn("chunk", F.floor(F.col("us") / (chunk_seconds * 1_000_000))))
    in_chunk = Window.partitionBy("k", "chunk").orderBy("us")
    e = e.withColumn("prev_us", F.lag("us").over(in_chunk))
    inner_start = (F.col("prev_us").isNotNull() & ((F.col("us") - F.col("prev_us")) > gap))
    chunks = e.groupBy("k", "chunk").agg(
        F.min("us").alias("c_min"), F.max("us").alias("c_max"),
        F.max(F.when(inner_start, F.col("us"))).alias("c_inner_last_start"))
    by_chunk = Window.partitionBy("k").orderBy("chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks
              .withColumn("prev_c_max", F.lag("c_max").over(by_chunk))
              .withColumn("first_starts", F.col("prev_c_max").isNull()
                          | ((F.col("c_min") - F.col("prev_c_max")) > gap))
              .withColumn("c_last_start", F.coalesce(
                  "c_inner_last_start", F.when(F.col("first_starts"), F.col("c_min"))))
              .withColumn("carry_start", F.last("c_last_start", ignorenulls=True).over(before))
              .select("k", "chunk", "first_starts", "carry_start"))
    e = e.join(chunks, ["k", "chunk"])
    is_start = F.when(F.col("prev_us").isNull(), F.col("first_starts")).otherwise(inner_start)
    e = e.withColumn("start_in_chunk",
                     F.max(F.when(is_start, F.col("us"))).over(in_chunk))
    e = e.withColumn("session_us", F.coalesce("start_in_chunk", "carry_start"))
    return (e.groupBy("k", "session_us")
            .agg(F.min("t").alias("session_start"), F.max("t").alias("session_end"),
                 F.count(F.lit(1)).alias("activities"))
            .select(F.col("k").alias(key), "session_start", "session_end", "activities"))


def rolling_distinct(day_members: DataFrame, key: str, day: str, member: str,
                     days: int = 7) -> DataFrame:
    """Distinct ``member`` values per ``key`` over the ``days`` days ending on
    each day the key has a row. Returns ``key, day, distinct_count``."""
    spread = day_members.select(key, day, member).distinct().select(
        key, member, F.col(day).alias("__own"),
        F.explode(F.sequence(F.col(day), F.date_add(F.col(day), days - 1))).alias("__d"))
    # One row per member first; a day counts if any row falls on it itself.
    members = spread.groupBy(key, "__d", member).agg(F.max(F.col("__own") == F.col("__d")).alias("__present"))
    return (members.groupBy(key, "__d").agg(F.count(member).alias("distinct_count"), F.max("__present").alias("__present"))
            .where("__present").select(key, F.col("__d").alias(day), "distinct_count"))


def trailing_baseline(daily: DataFrame, key: str, day: str, value: str,
                      window_days: int = 14) -> DataFrame:
    """For each (key, day) row of ``daily`` at least ``window_days`` after the
    key's first day: the population mean and standard deviation of ``value``
    over the ``window_days`` preceding calendar days, missing days being 0.

    Sums are integers, so the variance ``(n*s2 - s1^2) / n^2`` is exact
    before the square root. Returns the input columns plus
    ``baseline_mean`` and ``baseline_std``.
    """
    n = window_days
    contrib = daily.select(
        key, F.col(value).cast("long").alias("__v"),
        F.explode(F.sequence(F.date_add(F.col(day), 1),
                             F.date_add(F.col(day), n))).alias("__t"))
    sums = contrib.groupBy(key, "__t").agg(F.sum("__v").alias("__s1"),
                                           F.sum(F.col("__v") * F.col("__v")).alias("__s2"))
    first = daily.groupBy(key).agg(F.min(day).alias("__first"))
    joined = (daily.join(first, key)
              .where(F.col(day) >= F.date_add(F.col("__first"), n))
              .join(sums.withColumnRenamed("__t", day), [key, day], "left")
              .fillna(0, ["__s1", "__s2"]))
    var_num = F.col("__s2") * n - F.col("__s1") * F.col("__s1")
    return (joined.withColumns({
        "baseline_mean": F.col("__s1") / F.lit(float(n)),
        "baseline_std": F.sqrt(var_num.cast("double") / F.lit(float(n * n))),
    }).drop("__first", "__s1", "__s2"))


def as_of_join(events: DataFrame, states: DataFrame, keys: Sequence[str], event_time: str, state_time: str,
               out: str = "state", chunk: str = "day") -> DataFrame:
    """Every row of ``events`` with ``out``: the row of ``states`` with the same
    ``keys`` that was the latest at ``event_time``, null where there was none.

    Both sides are merged in order of time, so states are not expanded into days and
    no event is matched with more than one. The order is kept within a ``chunk`` of
    time of each key, and every chunk begins with the state that the ones before
    left; a key that holds most events is spread over its chunks. Events without a
    key or time find no state. Of states of the same time, ``states`` must hold one."""
    keys, begin = list(keys), lambda column: F.date_trunc(chunk, column)
    state = F.struct(*states.columns)
    shape = states.select(state.alias("s")).schema["s"].dataType
    marks = states.select(*keys, begin(F.col(state_time)).alias("__chunk"), F.col(state_time).cast("timestamp").alias("__time"), state.alias("__state"))
    rows = events.select(*keys, begin(F.col(event_time)).alias("__chunk"), F.col(event_time).cast("timestamp").alias("__time"), F.struct(*events.columns).alias("__event"))
    # One row per key and chunk: the last state in it, carried on to the following ones.
    ends = (marks.groupBy(*keys, "__chunk").agg(F.max_by("__state", "__time").alias("__state"))
            .unionByName(rows.select(*keys, "__chunk").distinct().withColumn("__state", F.lit(None).cast(shape)))
            .groupBy(*keys, "__chunk").agg(F.first("__state", ignorenulls=True).alias("__state")))
    before = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("__state", F.last("__state", ignorenulls=True).over(before)).where("__state is not null")
    merged = (rows.unionByName(marks, allowMissingColumns=True)
              .unionByName(carried.withColumn("__time", F.lit(None).cast("timestamp")), allowMissingColumns=True))
    # At equal times the state comes first, and so does the carried one of a chunk.
    order = Window.partitionBy(*keys, "__chunk").orderBy(F.asc_nulls_first("__time"), F.col("__event").isNotNull())
    known = F.last("__state", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    usable = F.col("__time").isNotNull()
    for key in keys:
        usable = usable & F.col(key).isNotNull()
    return (merged.withColumn("__known", known).where("__event is not null")
            .select("__event.*", F.when(usable, F.col("__known")).alias(out)))
