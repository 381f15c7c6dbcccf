"""Workspace metadata scans: one JSON document per workspace and scan,
parsed with an explicit schema (no inference pass over the documents)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlake.operators.dedup import latest_per_key

S = T.StringType()

_ARTIFACT = T.StructType([T.StructField("id", S), T.StructField("name", S),
                          T.StructField("datasetId", S)])
_UPSTREAM = T.ArrayType(T.StructType([T.StructField("targetId", S)]))
_DATASET = T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("configuredBy", S),
    T.StructField("tables", T.ArrayType(T.StructType([
        T.StructField("name", S),
        T.StructField("columns", T.ArrayType(T.StructType([
            T.StructField("name", S), T.StructField("dataType", S)]))),
        T.StructField("measures", T.ArrayType(T.StructType([
            T.StructField("name", S), T.StructField("expression", S)]))),
    ]))),
    T.StructField("datasourceUsages", T.ArrayType(T.StructType([
        T.StructField("datasourceType", S),
        T.StructField("connectionDetails", T.StructType([
            T.StructField("server", S), T.StructField("database", S)])),
    ]))),
    T.StructField("upstreamDatasets", _UPSTREAM),
    T.StructField("upstreamDataflows", _UPSTREAM),
])
_NAMED = T.StructType([T.StructField("id", S), T.StructField("name", S)])

# Item arrays of a scanned workspace, in the order they are reported.
ITEM_KINDS = ["reports", "dashboards", "datasets", "dataflows", "notebooks", "lakehouses",
              "datapipelines", "warehouses"]

SCAN_SCHEMA = T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("type", S),
    T.StructField("state", S), T.StructField("isOnDedicatedCapacity", T.BooleanType()),
    T.StructField("capacityId", S), T.StructField("description", S),
    T.StructField("reports", T.ArrayType(_ARTIFACT)),
    T.StructField("dashboards", T.ArrayType(_ARTIFACT)),
    T.StructField("datasets", T.ArrayType(_DATASET)),
    T.StructField("dataflows", T.ArrayType(_NAMED)),
    T.StructField("notebooks", T.ArrayType(_NAMED)),
    T.StructField("lakehouses", T.ArrayType(_NAMED)),
    T.StructField("datapipelines", T.ArrayType(_NAMED)),
    T.StructField("warehouses", T.ArrayType(_NAMED)),
    T.StructField("users", T.ArrayType(T.StructType([
        T.StructField("identifier", S), T.StructField("principalType", S),
        T.StructField("workspaceUserAccessRight", S)]))),
])

# Access rights from strongest to weakest.
ACCESS_RIGHTS = ["Admin", "Member", "Contributor", "Viewer"]


def parse_json_object(text: F.Column, schema: T.StructType) -> F.Column:
    """The fields of ``schema`` in a text that is one JSON object, else NULL.

    Whether the text is an object does not depend on the schema: a field of
    an unexpected type is NULL and the others are kept. The text is tested as
    the only element of an array, which leaves no room for anything behind
    the object."""
    alone = F.concat(F.lit("["), text, F.lit("]"))
    is_object = (text.rlike(r"^[ \t\r\n]*\{")
                 & F.try_parse_json(alone).isNotNull() & (F.json_array_length(alone) == 1))
    return F.when(is_object, F.from_json(text, schema))


def parse_scans(scan_results: DataFrame) -> DataFrame:
    """Scans with the parsed document ``doc`` and ``valid`` (the payload is a
    JSON object)."""
    parsed = scan_results.withColumn("doc", parse_json_object(F.col("payload"), SCAN_SCHEMA))
    return parsed.withColumn("valid", F.col("doc").isNotNull())


def current_scans(scan_results: DataFrame) -> DataFrame:
    """Each workspace's latest valid scan (greatest scanned_at, then
    scan_id); invalid scans never count."""
    valid = parse_scans(scan_results).where("valid")
    return latest_per_key(valid, ["workspace_id"],
                          [F.col("scanned_at").desc(), F.col("scan_id").desc()])


def item_entries(scans: DataFrame) -> DataFrame:
    """One row per element of every item array of ``doc``: ``workspace_id,
    item_kind, pos, item_id, item_name, dataset_id`` (dataset of reports and
    dashboards). All arrays are combined and exploded once."""
    entry = T.StructType([
        T.StructField("item_kind", S, False), T.StructField("pos", T.IntegerType(), False),
        T.StructField("item_id", S), T.StructField("item_name", S),
        T.StructField("dataset_id", S)])

    def as_entry(kind: str):
        has_ds = kind in ("reports", "dashboards")
        return lambda x, i: F.struct(
            F.lit(kind).alias("item_kind"), i.alias("pos"), x["id"].alias("item_id"),
            x["name"].alias("item_name"),
            (x["datasetId"] if has_ds else F.lit(None).cast("string")).alias("dataset_id"))

    parts = [F.coalesce(F.transform(F.col(f"doc.{kind}"), as_entry(kind)),
                        F.array().cast(T.ArrayType(entry)))
             for kind in ITEM_KINDS]
    return (scans.select("workspace_id", F.explode(F.concat(*parts)).alias("e"))
            .select("workspace_id", "e.*"))
