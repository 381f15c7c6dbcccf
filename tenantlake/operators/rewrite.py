"""Ordered replacement of identifiers inside text.

A crosswalk is an ordered list of ``(seq, old_id, new_id)`` pairs. An item
at position ``seq`` sees only the pairs before it, applied one after another
with every literal occurrence replaced, so replacements cascade (A to B,
then B to C, turns A into C) and self or forward references keep old ids.

Applying every earlier pair to every item costs items x pairs string scans.
Instead, the pairs that can act on a text are found with a join:

* GUID-shaped ids occurring in the text are extracted once and joined to the
  crosswalk on equality;
* ids introduced by a matched replacement are followed the same way, round
  by round (a cascade A to B, then B to C).

Only those pairs are folded over the text, in crosswalk order, with Spark's
``replace``; any other pair would not change the text. Ids of another shape are
found by a join too, on short runs of characters. What they write can make up any
other id together with the text around it, so from the first replacement by such a
pair on, that text, and only that text, is given the rest of its crosswalk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.functions.columns import GUID_PATTERN, is_guid
from tenantlake.session import shared_root


#: Characters of an indexed run.
_GRAM = 4


def _pairs(crosswalk: DataFrame, scope: Sequence[str]) -> DataFrame:
    return (crosswalk.where(F.col("old_id").isNotNull() & (F.col("old_id") != "")
                            & F.col("new_id").isNotNull())
            .select(*scope, F.col("seq").alias("p_seq"), "old_id", "new_id"))


def applicable_pairs(texts: DataFrame, crosswalk: DataFrame, scope: Sequence[str],
                     text: str = "text", seq: str = "seq", earlier_only: bool = True,
                     cascade: bool = True) -> DataFrame:
    """Per text row ``(*scope, seq)``, the crosswalk pairs that can change it:
    ``*scope, seq, p_seq, old_id, new_id``.

    GUID-shaped old ids are matched by joining the GUID tokens of the text
    with the crosswalk. With ``cascade``, the new ids of matched pairs are
    followed the same way (a replacement can introduce an id a later pair
    replaces), round by round until no pair is added; rounds are as many as
    the longest chain of such replacements. Old ids of any other shape are
    matched by a containment condition inside the join."""
    scope = list(scope)
    pairs = _pairs(crosswalk, scope)
    guid_pairs = pairs.where(is_guid("old_id"))
    other_pairs = pairs.where(~is_guid("old_id"))

    def earlier(df: DataFrame) -> DataFrame:
        return df.where(F.col("p_seq") < F.col("seq")) if earlier_only else df

    tokens = texts.select(*scope, F.col(seq).alias("seq"),
                          F.explode(F.array_distinct(F.regexp_extract_all(
                              F.col(text), F.lit(GUID_PATTERN), 0))).alias("old_id"))
    hits = earlier(tokens.join(guid_pairs, [*scope, "old_id"]))
    t = texts.select(*scope, F.col(seq).alias("seq"), F.col(text).alias("__text"))
    by_containment = earlier(
        t.join(other_pairs, [t[c] == other_pairs[c] for c in scope]
               + [F.instr(t["__text"], other_pairs["old_id"]) > 0])
        .select(*[t[c] for c in scope], "seq", "p_seq", "old_id", "new_id"))
    hits = hits.unionByName(by_containment)
    if cascade:
        # Only a pair whose old id occurs in some new id of its crosswalk can
        # be reached through a replacement; that set comes from the crosswalk
        # alone and is usually empty, in which case no round runs.
        shared_root(texts.sparkSession)
        introducible = (pairs.select(*scope, F.explode(F.regexp_extract_all(
            "new_id", F.lit(GUID_PATTERN), 0)).alias("old_id")).distinct())
        cascadable = guid_pairs.join(introducible, [*scope, "old_id"], "left_semi")
        cascadable = cascadable.checkpoint(eager=True)
        if not cascadable.isEmpty():
            hits = hits.checkpoint(eager=True)
            frontier = hits
            while True:
                introduced = (frontier.select(*scope, "seq", F.explode(F.regexp_extract_all(
                    "new_id", F.lit(GUID_PATTERN), 0)).alias("old_id")).distinct())
                more = (earlier(introduced.join(cascadable, [*scope, "old_id"]))
                        .join(hits.select(*scope, "seq", "p_seq"), [*scope, "seq", "p_seq"],
                              "left_anti")
                        .dropDuplicates([*scope, "seq", "p_seq"]))
                more = more.checkpoint(eager=True)
                if more.isEmpty():
                    break
                hits = hits.unionByName(more)
                frontier = more
    return hits.dropDuplicates([*scope, "seq", "p_seq"])


def _odd_pairs_by_text(texts: DataFrame, odd: DataFrame, scope: Sequence[str], text: str, seq: str) -> DataFrame:
    """Pairs with an ``old_id`` of another shape than a GUID beside the texts they may
    act on while only GUIDs are exchanged in them: ``*scope, seq, p_seq, old_id, new_id``.

    Characters that no GUID has then stay next to each other as in the original
    text. An id with a run of ``_GRAM`` of them is looked up in an index of such runs of
    the texts; any other id goes with every text of its crosswalk."""
    plain = f"[^0-9a-fA-F-]{{{_GRAM}}}"
    odd = odd.withColumn("gram", F.get(F.regexp_extract_all("old_id", F.lit(plain), 0), F.lit(0)))
    keyed, others = odd.where("gram is not null"), odd.where("gram is null").drop("gram")
    places = texts.select(*scope, F.col(seq).alias("seq"), F.col(text).alias("__text"))
    indexed = (places.join(keyed.select(*scope).distinct(), scope, "left_semi")
               .select(*scope, "seq", F.explode(F.array_distinct(F.regexp_extract_all("__text", F.lit(f"(?s)(?=({plain}))"), 1))).alias("gram")))
    return (indexed.join(keyed, [*scope, "gram"]).drop("gram")
            .unionByName(places.drop("__text").join(others, scope)))


def rewrite_ids(texts: DataFrame, crosswalk: DataFrame, scope: Sequence[str] = ("file_id",),
                text: str = "text", seq: str = "seq", out: str = "text_out",
                earlier_only: bool = True) -> DataFrame:
    """``texts`` with ``out``: ``text`` after replacing, in crosswalk order,
    every occurrence of each applicable old id by its new id. With
    ``earlier_only`` a row sees only pairs whose ``seq`` is smaller than its
    own; otherwise the whole crosswalk applies."""
    scope, pair = list(scope), F.struct("p_seq", "old_id", "new_id")
    pairs = _pairs(crosswalk, scope)
    odd = pairs.where(~is_guid("old_id"))
    hits = applicable_pairs(texts, crosswalk.where(is_guid("old_id")), scope, text, seq, earlier_only)
    by_shape = _odd_pairs_by_text(texts, odd, scope, text, seq)
    hits = hits.unionByName(by_shape.where("p_seq < seq") if earlier_only else by_shape)
    lists = hits.groupBy(*scope, "seq").agg(F.array_sort(F.collect_list(pair)).alias("__pairs"))
    joined = texts.join(lists.withColumnRenamed("seq", seq), [*scope, seq], "left")

    def apply(state: F.Column, p: F.Column) -> F.Column:
        """Go on until a pair that is not of two GUIDs has changed the text."""
        changed = F.replace(state["text"], p["old_id"], p["new_id"])
        plain = is_guid(p["old_id"]) & is_guid(p["new_id"])
        return F.when(state["stopped"].isNotNull(), state).otherwise(F.struct(
            changed.alias("text"), F.when(~plain & (changed != state["text"]), p["p_seq"]).alias("stopped")))

    nothing = F.array().cast(lists.schema["__pairs"].dataType)
    start = F.struct(F.col(text).alias("text"), F.lit(None).cast(pairs.schema["p_seq"].dataType).alias("stopped"))
    done = joined.withColumn("__state", F.aggregate(F.coalesce("__pairs", nothing), start, apply)).drop("__pairs")
    # What such a pair wrote can make up any other id together with the text around it.
    mixed = pairs.where(~is_guid("old_id") | ~is_guid("new_id")).select(*scope).distinct()
    whole = (pairs.join(mixed, scope, "left_semi").groupBy(*scope).agg(F.array_sort(F.collect_list(pair)).alias("__whole"))
             .withColumn("__stopped", F.lit(True)))
    done = done.withColumn("__stopped", F.col("__state.stopped").isNotNull()).join(whole, [*scope, "__stopped"], "left")
    rest = F.filter("__whole", lambda p: (p["p_seq"] > F.col("__state.stopped")) & ((p["p_seq"] < F.col(seq)) if earlier_only else F.lit(True)))
    folded = F.aggregate(F.coalesce(rest, nothing), F.col("__state.text"), lambda acc, p: F.replace(acc, p["old_id"], p["new_id"]))
    return done.select(*texts.columns, folded.alias(out))


def count_occurrences(text: F.Column, needle: F.Column) -> F.Column:
    """Non-overlapping occurrences of ``needle`` in ``text``."""
    return ((F.length(text) - F.length(F.replace(text, needle, F.lit(""))))
            / F.length(needle)).cast("int")
