"""Each query with a SQL statement of its result equals DuckDB's answer."""

import os

import pytest

from stancelens.plans import queries as Q
from tests.sqlcheck import assert_same

CASES = {
    "comment_day": Q.COMMENT_DAY_SQL,
    "strip_id_prefix": Q.STRIP_ID_PREFIX_SQL,
    "drop_sarcasm": Q.DROP_SARCASM_SQL,
    "drop_quotes": Q.DROP_QUOTES_SQL,
    "ingest_comments": Q.INGEST_COMMENTS_SQL,
    "ingest_submissions": Q.INGEST_SUBMISSIONS_SQL,
    "ingest_annotations": Q.INGEST_ANNOTATIONS_SQL,
    "stage_resume": Q.STAGE_RESUME_SQL,
    "parquet_stage_roundtrip": Q.PARQUET_STAGE_ROUNDTRIP_SQL,
    "binary_labels": Q.BINARY_LABELS_SQL,
    "label_comments": Q.LABEL_COMMENTS_SQL,
    "class_balance": Q.CLASS_BALANCE_SQL,
    "annotation_conflicts": Q.ANNOTATION_CONFLICTS_SQL,
    "validate_annotations": Q.VALIDATE_ANNOTATIONS_SQL,
    "dedupe_comments": Q.DEDUPE_COMMENTS_SQL,
    "dedupe_submissions": Q.DEDUPE_SUBMISSIONS_SQL,
    "merge_comment_revisions": Q.MERGE_COMMENT_REVISIONS_SQL,
    "thread_activity": Q.THREAD_ACTIVITY_SQL,
    "late_arrivals": Q.LATE_ARRIVALS_SQL,
    "orphan_threads": Q.ORPHAN_THREADS_SQL,
    "sql_over_views": Q.SQL_OVER_VIEWS_SQL,
    "reply_depth": Q.REPLY_DEPTH_SQL,
    "reply_subtree_size": Q.REPLY_SUBTREE_SIZE_SQL,
    "streaming_ingest_comments": Q.STREAMING_INGEST_COMMENTS_SQL,
    "streaming_thread_counts": Q.STREAMING_THREAD_COUNTS_SQL,
    "streaming_merge_revisions": Q.STREAMING_MERGE_REVISIONS_SQL,
    "text_whitespace": Q.TEXT_WHITESPACE_SQL,
    "text_unwrap_links": Q.TEXT_UNWRAP_LINKS_SQL,
    "text_strip_urls": Q.TEXT_STRIP_URLS_SQL,
    "text_tokens": Q.TEXT_TOKENS_SQL,
    "text_clean": Q.TEXT_CLEAN_SQL,
    "text_unigrams": Q.TEXT_UNIGRAMS_SQL,
    "text_bigrams": Q.TEXT_BIGRAMS_SQL,
    "text_trigrams": Q.TEXT_TRIGRAMS_SQL,
    "text_sanitize": Q.TEXT_SANITIZE_SQL,
    "sanitize_comments_file": Q.SANITIZE_COMMENTS_FILE_SQL,
    "text_feature_terms": Q.TEXT_FEATURE_TERMS_SQL,
    "tokenise_labelled": Q.TOKENISE_LABELLED_SQL,
    "vocabulary": Q.VOCABULARY_SQL,
    "vocabulary_roundtrip": Q.VOCABULARY_ROUNDTRIP_SQL,
    "build_training_set": Q.BUILD_TRAINING_SET_SQL,
    "term_counts": Q.TERM_COUNTS_SQL,
    "corpus_document_frequency": Q.CORPUS_DOCUMENT_FREQUENCY_SQL,
    "approx_top_terms": Q.APPROX_TOP_TERMS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, small_dir, name):
    assert_same(getattr(Q, name)(spark, small_dir), small_dir, CASES[name])


@pytest.mark.parametrize(
    "name",
    ["dedupe_comments", "merge_comment_revisions", "validate_annotations", "annotation_conflicts", "label_comments",
     "text_sanitize", "text_feature_terms", "vocabulary"],
)
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    assert_same(getattr(Q, name)(spark, odd), odd, CASES[name])
