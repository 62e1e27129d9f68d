"""Each job against its plain-SQL statement, on the small tables and on the odd ones.

The odd tables repeat rows and keys and hold nulls. Statements are evaluated by
DuckDB over the same Parquet files; window statements expand every window by
brute force, so they share no logic with the block-based sliding means.
"""

from __future__ import annotations

import os

import pytest

from ballotlens.plans import labels, measurements, posts, reactions, removal, sentiment, terms
from tests.compare import assert_same, assert_same_in_duckdb, duck
from tests.conftest import data_dir

CASES = [
    ("ingest_posts", posts.ingest_posts, posts.INGEST_POSTS_SQL),
    ("quarantine_bad_payloads", posts.quarantine_bad_payloads, posts.QUARANTINE_BAD_PAYLOADS_SQL),
    ("latest_posts", posts.latest_posts, posts.LATEST_POSTS_SQL),
    ("tracked_posts", posts.tracked_posts, posts.TRACKED_POSTS_SQL),
    ("drop_excluded_community", posts.drop_excluded_community, posts.DROP_EXCLUDED_COMMUNITY_SQL),
    ("keyword_filter", posts.keyword_filter, posts.KEYWORD_FILTER_SQL),
    ("post_text", posts.post_text, posts.POST_TEXT_SQL),
    ("archive_raw_points", posts.archive_raw_points, posts.ARCHIVE_RAW_POINTS_SQL),
    ("late_messages", posts.late_messages, posts.LATE_MESSAGES_SQL),
    ("parse_model_replies", sentiment.parse_model_replies, sentiment.PARSE_MODEL_REPLIES_SQL),
    ("quarantine_bad_replies", sentiment.quarantine_bad_replies, sentiment.QUARANTINE_BAD_REPLIES_SQL),
    ("score_posts", sentiment.score_posts, sentiment.SCORE_POSTS_SQL),
    ("confident_observations", sentiment.confident_observations, sentiment.CONFIDENT_OBSERVATIONS_SQL),
    ("rolling_sentiment", sentiment.rolling_sentiment, sentiment.ROLLING_SENTIMENT_SQL),
    ("rolling_sentiment_by_community", sentiment.rolling_sentiment_by_community,
     sentiment.ROLLING_SENTIMENT_BY_COMMUNITY_SQL),
    ("sentiment_trend_24h", sentiment.sentiment_trend_24h, sentiment.SENTIMENT_TREND_24H_SQL),
    ("sentiment_trend_7d", sentiment.sentiment_trend_7d, sentiment.SENTIMENT_TREND_7D_SQL),
    ("store_rolling_means", sentiment.store_rolling_means, sentiment.STORE_ROLLING_MEANS_SQL),
    ("backfill_rolling_sentiment", sentiment.backfill_rolling_sentiment,
     sentiment.BACKFILL_ROLLING_SENTIMENT_SQL),
    ("daily_sentiment_by_label", sentiment.daily_sentiment_by_label, sentiment.DAILY_SENTIMENT_BY_LABEL_SQL),
    ("reply_quality", sentiment.reply_quality, sentiment.REPLY_QUALITY_SQL),
    ("quarantine_report", posts.quarantine_report, posts.QUARANTINE_REPORT_SQL),
    ("classify_posts", terms.classify_posts, terms.CLASSIFY_POSTS_SQL),
    ("labelled_posts", terms.labelled_posts, terms.LABELLED_POSTS_SQL),
    ("tag_tokens", terms.tag_tokens, terms.TAG_TOKENS_SQL),
    ("entity_terms", terms.entity_terms, terms.ENTITY_TERMS_SQL),
    ("content_terms", terms.content_terms, terms.CONTENT_TERMS_SQL),
    ("post_terms", terms.post_terms, terms.POST_TERMS_SQL),
    ("term_counts", terms.term_counts, terms.TERM_COUNTS_SQL),
    ("peak_terms", terms.peak_terms, terms.PEAK_TERMS_SQL),
    ("top_terms_24h", terms.top_terms_24h, terms.TOP_TERMS_24H_SQL),
    ("top_terms_7d", terms.top_terms_7d, terms.TOP_TERMS_7D_SQL),
    ("term_shares", terms.term_shares, terms.TERM_SHARES_SQL),
    ("active_labels", terms.active_labels, terms.ACTIVE_LABELS_SQL),
    ("store_term_counts", terms.store_term_counts, terms.STORE_TERM_COUNTS_SQL),
    ("annotation_consensus", labels.annotation_consensus, labels.ANNOTATION_CONSENSUS_SQL),
    ("refresh_dashboard", measurements.refresh_dashboard, measurements.REFRESH_DASHBOARD_SQL),
    ("update_rolling_means", measurements.update_rolling_means, measurements.UPDATE_ROLLING_MEANS_SQL),
    ("distinctive_terms", reactions.distinctive_terms, reactions.DISTINCTIVE_TERMS_SQL),
    ("hourly_reaction", reactions.hourly_reaction, reactions.HOURLY_REACTION_SQL),
    ("term_sentiment", reactions.term_sentiment, reactions.TERM_SENTIMENT_SQL),
    ("unscored_posts", reactions.unscored_posts, reactions.UNSCORED_POSTS_SQL),
    ("community_sentiment_trend_24h", sentiment.community_sentiment_trend_24h, sentiment.COMMUNITY_SENTIMENT_TREND_24H_SQL),
    ("rising_terms", terms.rising_terms, terms.RISING_TERMS_SQL),
    ("posts_behind_top_terms", terms.posts_behind_top_terms, terms.POSTS_BEHIND_TOP_TERMS_SQL),
    ("returning_authors", reactions.returning_authors, reactions.RETURNING_AUTHORS_SQL),
    ("remove_author", removal.remove_author, removal.REMOVE_AUTHOR_SQL),
    ("label_model_agreement", labels.label_model_agreement, labels.LABEL_MODEL_AGREEMENT_SQL),
]

ORDERED = {"sentiment_trend_24h", "sentiment_trend_7d", "community_sentiment_trend_24h"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_statement(spark, folder, name, job, sql, tmp_path):
    con = duck(folder)
    n = assert_same_in_duckdb(job(spark, folder), con, sql, str(tmp_path))
    if name in ORDERED:
        assert_same(job(spark, folder), con, sql, ordered=True)
    assert n >= 0
