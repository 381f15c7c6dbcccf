"""The corpus pipeline on built rows, and every operator on an empty table."""

import pytest
from pyspark.sql import functions as F
from tenantlake.llm import (byte_pairs, contamination, credentials, hidden_markov, language_id, licence_scan,
                            line_templates, near_duplicates, packing, passages, quality)


@pytest.fixture
def landed(documents, spark, tmp_path):
    made = documents.where("text is not null").select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"), "key")
    made.write.parquet(f"{tmp_path}/documents.parquet")
    leak = [r["text"] for r in made.where("n_chars between 200 and 600").orderBy("text").limit(1).collect()]
    spark.createDataFrame([("i", leak[0])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [
    hidden_markov.text_likelihoods, line_templates.documents_without_boilerplate, near_duplicates.near_duplicate_groups,
    packing.packed_documents, language_id.document_languages, contamination.benchmark_contamination, licence_scan.document_licences,
    quality.document_quality, passages.repeated_passage_removal, credentials.credential_spans, byte_pairs.token_round_trip])
def test_empty_tables(spark, tmp_path, job):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert job(spark, str(tmp_path)).count() == 0
