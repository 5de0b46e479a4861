"""The corpus pipeline and all corpus queries on small made-up corpora."""

import random

import pytest
from campanile.llm import (byte_level, byte_pairs, contamination, exact_duplicates, filter_audit, language_model, languages,
                           licences, main_content, near_duplicates, quality, whitening)

QUERIES = [contamination.run_find_leaks, byte_pairs.run_encode_texts, language_model.run_score_texts,
           main_content.run_extract_main_text, licences.run_scan_licences, languages.run_identify_languages,
           exact_duplicates.run_exact_duplicates, near_duplicates.run_near_duplicates, quality.run_score_quality,
           whitening.run_whiten_embeddings, byte_level.run_encode_byte_level, filter_audit.run_audit_filters]


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "pages", "benchmark", "embeddings"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: f"{q.__module__}.{q.__name__}")
def test_empty_tables_give_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0
