"""Whether landed paged listings are complete.

A release is matched against the listing of its target workspace. An item on a page
that never landed looks new and is created a second time, so a listing is audited
before it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.operators.dedup import latest_per_key
from tenantlake.sources.manifests import ITEM_LISTING
from tenantlake.sources.scans import parse_json_object
from tenantlake.sources.tables import read_table

LISTING = ["run_id", "request_kind"]


def audit_listings(responses: DataFrame) -> DataFrame:
    """For every item and connection listing its number of ``pages`` and the page
    numbers at which it is incomplete.

    ``missing_pages`` did not land in a usable form, though a later page did, a request
    for them was throttled or the last page points to them. ``looping_pages`` carry the
    continuation token of an earlier page, so that following it leads back.
    ``broken_pages`` carry none, although there are later pages. A page counts if it was
    answered with 200 and a JSON object; of several answers the latest counts."""
    rows = responses.where(F.col("request_kind").isin("items", "connections"))
    top = rows.groupBy(*LISTING).agg(F.max("page_no").alias("top"))
    token = F.when(F.col("b.continuationToken") != "", F.col("b.continuationToken"))
    usable = (rows.where("status_code = 200").withColumn("b", parse_json_object(F.col("body"), ITEM_LISTING)).where("b is not null")
              .select(*LISTING, "page_no", "fetched_at", "response_id", token.alias("token")))
    pages = latest_per_key(usable, [*LISTING, "page_no"], [F.col("fetched_at").desc(), F.col("response_id").desc()])
    same_token = Window.partitionBy(*LISTING, "token").orderBy("page_no")
    marked = pages.withColumn("loops", F.col("token").isNotNull() & (F.row_number().over(same_token) > 1))
    numbers = lambda condition: F.sort_array(F.collect_list(F.when(condition, F.col("page_no"))))
    listed = marked.groupBy(*LISTING).agg(
        F.count(F.lit(1)).alias("pages"), F.max("page_no").alias("last"), numbers(F.lit(True)).alias("found"),
        numbers(F.col("loops")).alias("looping_pages"), numbers(F.col("token").isNull()).alias("without_token"))
    nothing = F.array().cast("array<int>")
    found = F.coalesce("found", nothing)
    # The page after the greatest number is expected if that page exists and has a token.
    goes_on = (F.col("last") == F.col("top")) & ~F.array_contains("without_token", F.col("top"))
    expected = F.sequence(F.lit(0), F.col("top") + F.coalesce(goes_on.cast("int"), F.lit(0)))
    result = top.join(listed, LISTING, "left").select(
        *LISTING, F.coalesce("pages", F.lit(0).cast("long")).alias("pages"), F.array_except(expected, found).alias("missing_pages"),
        F.coalesce("looping_pages", nothing).alias("looping_pages"),
        F.coalesce(F.filter("without_token", lambda n: n < F.col("last")), nothing).alias("broken_pages"))
    return result.withColumn("complete", F.size(F.concat("missing_pages", "looping_pages", "broken_pages")) == 0)


def listing_completeness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit all landed item and connection listings."""
    return audit_listings(read_table(spark, base_dir, "api_responses"))


LISTING_COMPLETENESS_AUDIT_SQL = """
WITH r AS (SELECT * FROM api_responses WHERE request_kind IN ('items', 'connections')),
p AS (SELECT run_id, request_kind, page_no, nullif(CAST(body AS JSON)->>'continuationToken', '') AS token FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, request_kind, page_no ORDER BY fetched_at DESC, response_id DESC) AS place
        FROM r WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT') t WHERE place = 1),
l AS (SELECT run_id, request_kind, max(page_no) AS top FROM r GROUP BY 1, 2),
n AS (SELECT l.run_id, l.request_kind, unnest(generate_series(0, CAST(top + 1 AS BIGINT))) AS k, top FROM l),
missing AS (SELECT n.run_id, n.request_kind, k FROM n LEFT JOIN p ON p.run_id = n.run_id AND p.request_kind = n.request_kind AND p.page_no = k
            WHERE p.page_no IS NULL AND (k <= top OR EXISTS (
              SELECT 1 FROM p q WHERE q.run_id = n.run_id AND q.request_kind = n.request_kind AND q.page_no = top AND q.token IS NOT NULL))),
looping AS (SELECT DISTINCT a.run_id, a.request_kind, a.page_no AS k FROM p a JOIN p b ON a.run_id = b.run_id AND a.request_kind = b.request_kind
            AND a.token = b.token AND b.page_no < a.page_no),
broken AS (SELECT DISTINCT a.run_id, a.request_kind, a.page_no AS k FROM p a JOIN p b ON a.run_id = b.run_id AND a.request_kind = b.request_kind
           AND a.token IS NULL AND b.page_no > a.page_no),
found AS (
  SELECT l.run_id, l.request_kind, (SELECT count(*) FROM p WHERE p.run_id = l.run_id AND p.request_kind = l.request_kind) AS pages,
         coalesce((SELECT list(CAST(k AS INTEGER) ORDER BY k) FROM missing m WHERE m.run_id = l.run_id AND m.request_kind = l.request_kind), []) AS missing_pages,
         coalesce((SELECT list(CAST(k AS INTEGER) ORDER BY k) FROM looping m WHERE m.run_id = l.run_id AND m.request_kind = l.request_kind), []) AS looping_pages,
         coalesce((SELECT list(CAST(k AS INTEGER) ORDER BY k) FROM broken m WHERE m.run_id = l.run_id AND m.request_kind = l.request_kind), []) AS broken_pages
  FROM l)
SELECT *, len(missing_pages) + len(looping_pages) + len(broken_pages) = 0 AS complete FROM found
"""
