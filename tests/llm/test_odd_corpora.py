"""Corpora that are unlike most: few long texts of a language, copies only, shared
ids, capitals with two small forms, and texts full of checksums."""

import random
import time

import pytest
from pyspark.sql import functions as F
from tenantlake.llm.contamination import benchmark_overlap, hit_words
from tenantlake.llm.credentials import find_credentials
from tenantlake.llm.language_id import identify_languages


def test_languages_of_long_texts_or_copies_only_are_learned(spark):
    made = random.Random(2)
    say = lambda letters, n: " ".join("".join(made.choices(letters, k=5)) for _ in range(n))
    copy = say("xyzw", 60)
    rows = [(say("abcde", 40), "short") for _ in range(900)] + [(say("fghij", 9000), "long") for _ in range(40)] + [(copy, "copies")] * 3000
    found = identify_languages(spark.createDataFrame(rows, "text string, lang string").repartition(6), F.lit(False))
    right = {r.lang: r.share for r in found.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share")).collect()}
    assert min(right.values()) > 0.95 and len(right) == 3


@pytest.mark.parametrize("separator", [" ", ". ", ":", "'", "\n"])
def test_greek_capitals_are_hit_whatever_separates_them(spark, separator):
    words = [f"ΛΟΓΟΣ{'ΑΒΓΔΕΖΗΘΙΚΛΜ'[k]}Σ" for k in range(12)]
    item = spark.createDataFrame([("i", " ".join(words))], "item_id string, text string")
    text = spark.createDataFrame([(1, "start " + separator.join(words) + separator + "end")], "doc_id long, text string")
    assert benchmark_overlap(text, item).select(hit_words()).first()[0] == 12


def test_time_grows_with_the_number_of_checksums(spark):
    """One text of many made-up checksums, with a random string at its end."""
    made = random.Random(3)
    text = lambda n: " ".join(f"{made.getrandbits(160):040x}" for _ in range(n)) + " Zq8kP2vXw7Lr4TnB9sYd3GhJ6mCf"
    took = []
    for n in (1000, 20_000, 80_000):
        began = time.time()
        spans = find_credentials(spark.createDataFrame([(1, text(n))], "doc_id long, text string")).first().spans
        took.append(time.time() - began)
        assert sum(s.kind == 2 for s in spans) == n
    assert took[2] < 4 * took[1] + 5
