"""What changed in semantic models between consecutive metadata scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.sources.scans import parse_scans
from tenantlake.sources.tables import read_table

_ELEMENT = "array<struct<element: string, table_name: string, name: string, value: string>>"


def _elements(model: str) -> F.Column:
    """A model, its tables, columns and measures in document order."""
    entry = lambda kind, table, name, value: F.struct(
        F.lit(kind).alias("element"), table.alias("table_name"), name.alias("name"), value.alias("value"))
    none, nothing = F.lit(None).cast("string"), F.array().cast(_ELEMENT)
    inside = lambda table: F.concat(
        F.array(entry("table", table["name"], none, none)),
        F.coalesce(F.transform(table["columns"], lambda c: entry("column", table["name"], c["name"], c["dataType"])), nothing),
        F.coalesce(F.transform(table["measures"], lambda m: entry("measure", table["name"], m["name"], m["expression"])), nothing))
    tables = F.flatten(F.transform(F.col(f"{model}.tables"), inside))
    return F.concat(F.array(entry("model", none, none, F.col(f"{model}.name"))), F.coalesce(tables, nothing))


def model_changes(scan_results: DataFrame) -> DataFrame:
    """Every model, table, column and measure that a valid scan added, removed or
    changed against the scan of its workspace before it.

    Models are compared by a digest first. Only those whose digests differ are taken
    apart, which in most scans are few. Of elements that a scan repeats, the last in
    document order counts; an added or removed model gives a row for all it holds."""
    scans = parse_scans(scan_results).where("valid").select("workspace_id", "scan_id", "scanned_at", "doc.datasets")
    order = Window.partitionBy("workspace_id").orderBy("scanned_at", "scan_id")
    # A scan is the newer side of its own comparison and the older side of the next one.
    sides = F.array(F.struct(F.when(F.lag("scan_id").over(order).isNotNull(), F.col("scan_id")).alias("later"), F.lit(True).alias("is_new")),
                    F.struct(F.lead("scan_id").over(order).alias("later"), F.lit(False).alias("is_new")))
    models = (scans.select("workspace_id", "datasets", sides.alias("sides")).select("workspace_id", "datasets", F.explode("sides").alias("side")).where("side.later is not null")
              .select("workspace_id", F.col("side.later").alias("scan_id"), "side.is_new", F.posexplode("datasets").alias("place", "model"))
              .withColumn("model_id", F.col("model.id")))
    digest = lambda new: F.sort_array(F.collect_list(F.when(F.col("is_new") == new, F.struct("place", "digest"))))["digest"]
    changed = (models.select("scan_id", "model_id", "is_new", "place", F.sha2(F.to_json("model"), 256).alias("digest"))
               .groupBy("scan_id", "model_id").agg(digest(True).alias("new"), digest(False).alias("old")).where("new <> old")
               .select(F.col("scan_id").alias("changed_scan"), F.col("model_id").alias("changed_model")))
    parts = (models.join(changed, (F.col("scan_id") == F.col("changed_scan")) & F.col("model_id").eqNullSafe(F.col("changed_model")), "left_semi")
             .select("workspace_id", "scan_id", "model_id", "is_new", "place", F.posexplode(_elements("model")).alias("inner_place", "e")))
    last = lambda new: F.max_by(F.struct("e.value"), F.when(F.col("is_new") == new, F.struct("place", "inner_place")))
    compared = (parts.groupBy("workspace_id", "scan_id", "model_id", "e.element", "e.table_name", "e.name")
                .agg(last(True).alias("new"), last(False).alias("old")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old.value").eqNullSafe(F.col("new.value")), "changed"))
    return (compared.withColumn("change", change).where("change is not null")
            .select("workspace_id", "scan_id", "model_id", "element", "table_name", "name", "change",
                    F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value")))


def model_schema_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of all scanned semantic models, so that report owners see what broke."""
    return model_changes(read_table(spark, base_dir, "scan_results"))


MODEL_SCHEMA_CHANGES_SQL = """
WITH s AS (SELECT workspace_id, scan_id, CAST(payload AS JSON) AS doc,
                  lead(scan_id) OVER (PARTITION BY workspace_id ORDER BY scanned_at, scan_id) AS next_id,
                  lag(scan_id) OVER (PARTITION BY workspace_id ORDER BY scanned_at, scan_id) AS before_id
           FROM scan_results WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
d AS (SELECT workspace_id, scan_id, next_id, before_id, unnest(CAST(json_extract(doc, '$.datasets[*]') AS JSON[])) AS m FROM s),
t AS (SELECT d.*, unnest(CAST(json_extract(m, '$.tables[*]') AS JSON[])) AS t FROM d),
e AS (SELECT workspace_id, scan_id, next_id, before_id, m->>'id' AS model_id, 'model' AS element, NULL AS table_name, NULL AS name, m->>'name' AS value FROM d
      UNION ALL SELECT workspace_id, scan_id, next_id, before_id, m->>'id', 'table', t->>'name', NULL, NULL FROM t
      UNION ALL SELECT workspace_id, scan_id, next_id, before_id, m->>'id', 'column', t->>'name', c->>'name', c->>'dataType'
                FROM (SELECT *, unnest(CAST(json_extract(t, '$.columns[*]') AS JSON[])) AS c FROM t) x
      UNION ALL SELECT workspace_id, scan_id, next_id, before_id, m->>'id', 'measure', t->>'name', c->>'name', c->>'expression'
                FROM (SELECT *, unnest(CAST(json_extract(t, '$.measures[*]') AS JSON[])) AS c FROM t) x),
n AS (SELECT * FROM e WHERE before_id IS NOT NULL), o AS (SELECT * REPLACE (next_id AS scan_id) FROM e WHERE next_id IS NOT NULL)
SELECT coalesce(n.workspace_id, o.workspace_id) AS workspace_id, coalesce(n.scan_id, o.scan_id) AS scan_id, coalesce(n.model_id, o.model_id) AS model_id,
       coalesce(n.element, o.element) AS element, coalesce(n.table_name, o.table_name) AS table_name, coalesce(n.name, o.name) AS name,
       CASE WHEN o.element IS NULL THEN 'added' WHEN n.element IS NULL THEN 'removed' ELSE 'changed' END AS change, o.value AS old_value, n.value AS new_value
FROM n FULL JOIN o ON n.scan_id = o.scan_id AND n.model_id IS NOT DISTINCT FROM o.model_id AND n.element = o.element
  AND n.table_name IS NOT DISTINCT FROM o.table_name AND n.name IS NOT DISTINCT FROM o.name
WHERE n.element IS NULL OR o.element IS NULL OR n.value IS DISTINCT FROM o.value
"""
