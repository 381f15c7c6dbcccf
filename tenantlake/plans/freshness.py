"""How old the data behind reports is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.operators.graph import reachability
from tenantlake.plans.scans import LINEAGE_UPSTREAM_CLOSURE_SQL, lineage_edges
from tenantlake.session import shared_root
from tenantlake.sources.scans import current_scans, item_entries
from tenantlake.sources.tables import read_table


def report_data_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every report and dashboard, the oldest last refresh among all items it
    depends on, and whether newer data waits somewhere in that chain: an item whose own
    source was refreshed after it. Items that were never refreshed with success, such as
    dataflows that no capacity lists, are counted apart."""
    shared_root(spark)
    # Edges and reports both come from the parsed scans.
    scans = current_scans(read_table(spark, base_dir, "scan_results")).select("workspace_id", "doc").checkpoint(eager=True)
    edges = lineage_edges(scans).checkpoint(eager=True)
    reports = (item_entries(scans).where(F.col("item_kind").isin("reports", "dashboards") & F.col("item_id").isNotNull())
               .select(F.col("item_id").alias("report_id")).distinct())
    refreshed = (read_table(spark, base_dir, "refreshables").where("last_refresh.status = 'Completed' and item_id is not null")
                 .groupBy("item_id").agg(F.max("last_refresh.end_time").alias("refreshed_at")))
    source = refreshed.select(F.col("item_id").alias("dst"), F.col("refreshed_at").alias("source_at"))
    newest = edges.join(source, "dst").groupBy(F.col("src").alias("item_id")).agg(F.max("source_at").alias("source_at"))
    state = refreshed.join(newest, "item_id", "left").select(
        F.col("item_id").alias("dst"), "refreshed_at", F.coalesce(F.col("source_at") > F.col("refreshed_at"), F.lit(False)).alias("behind"))
    chains = (reachability(edges).where("src <> dst").select(F.col("src").alias("report_id"), "dst")
              .join(reports, "report_id", "left_semi").join(state, "dst", "left"))
    age = F.when(F.col("refreshed_at").isNotNull(), F.struct("refreshed_at", "dst"))
    found = chains.groupBy("report_id").agg(F.count(F.lit(1)).alias("chain_items"), F.count_if(F.col("refreshed_at").isNull()).alias("unknown_items"),
                                            F.min(age).alias("oldest"), F.max("behind").alias("behind"))
    return reports.join(found, "report_id", "left").select(
        "report_id", F.coalesce("chain_items", F.lit(0)).alias("chain_items"), F.coalesce("unknown_items", F.lit(0)).alias("unknown_items"),
        F.col("oldest.refreshed_at").alias("oldest_refresh"), F.col("oldest.dst").alias("oldest_item_id"), F.coalesce("behind", F.lit(False)).alias("behind"))


REPORT_DATA_FRESHNESS_SQL = LINEAGE_UPSTREAM_CLOSURE_SQL.replace("SELECT src AS item_id", ", closure AS (SELECT src AS item_id") + """),
done AS (SELECT item_id, max(last_refresh.end_time) AS at FROM refreshables WHERE last_refresh.status = 'Completed' GROUP BY 1),
late AS (SELECT DISTINCT e.src AS item_id FROM edges e JOIN done a ON a.item_id = e.src JOIN done b ON b.item_id = e.dst WHERE b.at > a.at)
SELECT r.id AS report_id, count(c.upstream_id) AS chain_items, count(c.upstream_id) - count(d.at) AS unknown_items, min(d.at) AS oldest_refresh,
       arg_min(d.item_id, (d.at, d.item_id)) FILTER (d.at IS NOT NULL) AS oldest_item_id, coalesce(bool_or(l.item_id IS NOT NULL), false) AS behind
FROM (SELECT DISTINCT x->>'id' AS id FROM arts WHERE x->>'id' IS NOT NULL) r
LEFT JOIN closure c ON c.item_id = r.id LEFT JOIN done d ON d.item_id = c.upstream_id LEFT JOIN late l ON l.item_id = c.upstream_id
GROUP BY 1
"""
