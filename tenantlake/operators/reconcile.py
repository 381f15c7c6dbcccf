"""Reconciling wanted items with an existing catalog.

All matches are exact equality joins. "First match" needs an explicit order
column: the catalog is reduced to one row per key with ``min_by`` (a
partially aggregated, map-side combined reduction), so the join that follows
never multiplies the wanted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.columns import guid_from_md5


def first_matches(catalog: DataFrame, keys: Sequence[str], id_col: str,
                  order: Sequence[str]) -> DataFrame:
    """Per key of ``catalog``: the id of its first row by ``order`` and the
    number of rows. Returns ``*keys, first_id, match_count``."""
    return (catalog.groupBy(*keys)
            .agg(F.min_by(id_col, F.struct(*order)).alias("first_id"),
                 F.count(F.lit(1)).cast("int").alias("match_count")))


def lookup_first(wanted: DataFrame, catalog: DataFrame, on: Sequence[tuple[str, str]],
                 id_col: str, order: Sequence[str]) -> DataFrame:
    """``wanted`` with ``first_id`` (NULL without a match) and
    ``match_count`` (0 without a match). ``on`` pairs wanted columns with
    catalog columns; equality is exact (NULL matches nothing)."""
    keys = [c for _, c in on]
    firsts = first_matches(catalog, keys, id_col, order)
    cond = [wanted[w] == firsts[c] for w, c in on]
    return (wanted.join(firsts, cond, "left").drop(*keys)
            .withColumn("match_count", F.coalesce("match_count", F.lit(0))))


def created_id(*parts: Column | str) -> Column:
    """Deterministic id for a new object: MD5 of the text ``parts`` joined
    by '/', as a GUID. Reruns and reviewers get the same ids."""
    return guid_from_md5(F.concat_ws("/", *[F.col(p) if isinstance(p, str) else p
                                            for p in parts]))


def plan_upserts(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each item ``create`` or ``update`` against its file's catalog,
    matched by display name and type; an update keeps the catalog id, a
    create gets ``created_id(target_workspace_id, org_id)``. The catalog is
    the listing taken before any item is deployed, so repeated unmatched
    items are all created."""
    matched = lookup_first(
        items, catalog.withColumnRenamed("display_name", "c_name")
        .withColumnRenamed("item_type", "c_type").withColumnRenamed("run_id", "c_run"),
        [("file_id", "c_run"), ("display_name", "c_name"), ("item_type", "c_type")],
        "item_id", ["page_no", "pos"])
    return matched.withColumns({
        "action": F.when(F.col("first_id").isNull(), "create").otherwise("update"),
        "target_id": F.coalesce("first_id", created_id("target_workspace_id", "org_id")),
    })


def resolve_names(names: DataFrame, entries: DataFrame, order: Sequence[str],
                  prefix: str = "connection:") -> DataFrame:
    """Get-or-create by name: each ``name`` resolves to the ``id`` of the
    first entry with exactly that ``display_name``; without one, to a new
    id from ``prefix + name``. A match is reused even if other attributes
    differ. Returns ``name, id, created``."""
    wanted = entries.join(names.select(F.col("name").alias("display_name")), "display_name",
                          "left_semi")
    firsts = first_matches(wanted, ["display_name"], "id", order)
    return (names.join(firsts, names["name"] == firsts["display_name"], "left")
            .select("name",
                    F.coalesce("first_id", guid_from_md5(F.concat(F.lit(prefix), F.col("name"))))
                    .alias("id"),
                    F.col("first_id").isNull().alias("created")))


def earliest_pair(crosswalk: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Per old id: the smallest crosswalk position it appears at."""
    return crosswalk.groupBy(*scope, "old_id").agg(F.min("seq").alias("first_seq"))


def rebind_sources(bindings: DataFrame, rules: DataFrame, models: Sequence[str]) -> DataFrame:
    """Point data source bindings at a new endpoint.

    ``rules`` holds per workspace the selector (``old_server``,
    ``old_database``) of SQL sources and the replacement (``new_server``,
    ``new_database``); it has one row per workspace. A binding of a listed
    model whose type is ``Sql`` and whose server and database equal the
    selector exactly is rebound; others pass unchanged."""
    joined = bindings.join(rules, "workspace_id", "left")
    hit = (F.col("new_server").isNotNull() & F.col("model_name").isin(list(models))
           & (F.col("datasource_type") == "Sql") & (F.col("server") == F.col("old_server"))
           & (F.col("database_name") == F.col("old_database")))
    hit = F.coalesce(hit, F.lit(False))
    return joined.select(
        *[c for c in bindings.columns if c not in ("server", "database_name")],
        F.when(hit, F.col("new_server")).otherwise(F.col("server")).alias("server"),
        F.when(hit, F.col("new_database")).otherwise(F.col("database_name")).alias("database_name"),
        hit.alias("rebound"))


def filter_mapped(df: DataFrame, crosswalk: DataFrame, column: str, keep: bool = True,
                  scope: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose ``column`` is (``keep``) or is not an old id of
    the crosswalk (within ``scope``), as a semi or anti join."""
    olds = crosswalk.select(*scope, F.col("old_id").alias(column)).distinct()
    return df.join(olds, [*scope, column], "left_semi" if keep else "left_anti")
