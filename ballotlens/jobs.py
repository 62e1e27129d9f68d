"""The catalogue of jobs by name, for running them from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ballotlens.plans import labels, measurements, models, posts, reactions, removal, sentiment, streams, tagging, terms, topics

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """Every job of the library, by name."""
    modules = [posts, sentiment, terms, labels, models, measurements, reactions, removal, topics, tagging, streams]
    names = {
        posts: ["ingest_posts", "quarantine_bad_payloads", "latest_posts", "tracked_posts",
                "drop_excluded_community", "keyword_filter", "post_text", "publish_post_messages",
                "archive_raw_points", "late_messages", "quarantine_report",
                "replay_archive"],
        sentiment: ["parse_model_replies", "quarantine_bad_replies", "reply_quality", "score_posts",
                    "confident_observations", "rolling_sentiment", "rolling_sentiment_by_community",
                    "sentiment_trend_24h", "sentiment_trend_7d", "store_rolling_means",
                    "line_protocol_rolling_means", "backfill_rolling_sentiment", "daily_sentiment_by_label",
                    "community_sentiment_trend_24h"],
        terms: ["classify_posts", "labelled_posts", "offline_party_labels", "tag_tokens", "entity_terms",
                "content_terms", "post_terms", "term_counts", "peak_terms", "top_terms_24h", "top_terms_7d",
                "term_shares", "active_labels", "store_term_counts", "line_protocol_term_counts",
                "encode_term_messages", "approx_top_terms",
                "rising_terms", "posts_behind_top_terms"],
        labels: ["annotation_consensus", "label_model_agreement", "train_party_classifier"],
        models: ["sentiment_prompts", "offline_sentiment_scores", "llm_sentiment_scores", "zero_shot_party",
                 "stream_score_posts", "train_sentiment_model"],
        measurements: ["refresh_dashboard", "update_rolling_means"],
        reactions: ["distinctive_terms", "hourly_reaction", "term_sentiment", "unscored_posts",
                    "returning_authors"],
        removal: ["remove_author"],
        topics: ["discover_topics"],
        tagging: ["train_pos_tagger", "tag_tokens_with_tagger", "tagger_agreement"],
        streams: ["stream_ingest_posts", "stream_term_counts", "stream_rolling_sentiment",
                  "restart_rolling_sentiment", "stream_fan_out"],
    }
    return {name: getattr(m, name) for m in modules for name in names[m]}
