"""Registry of jobs that run on a directory of raw tables. Each takes ``(spark, data_dir)``."""

from tickertone.plans.layers import (
    analyst,
    bronze,
    charts,
    compaction,
    dashboard,
    gold,
    history,
    incremental,
    medallion,
    previews,
    rescore,
    retraction,
    silver,
)
from tickertone.plans.market import assets, breadth, daily, feeds
from tickertone.plans.models import assets as asset_models
from tickertone.plans.models import classifiers, lexicons, topics
from tickertone.plans.news import headings, mentions, scores, sightings, stories, words
from tickertone.plans.quality import delivery, prices, quarantine, responses, scrapes
from tickertone.plans.quality import gold as gold_checks
from tickertone.plans.signals import correlation, events, series
from tickertone.streaming import alerts
from tickertone.streaming import headlines as live_headlines
from tickertone.streaming import layers as live_layers
from tickertone.streaming import quotes as live_quotes

_ALL_JOBS = (
    # Medallion layers
    bronze.bronze_market_landing,
    bronze.bronze_news_landing,
    compaction.bronze_news_compaction,
    silver.silver_market_build,
    silver.silver_news_build,
    gold.gold_daily_metrics,
    analyst.gold_from_sql,
    history.gold_version_history,
    dashboard.dashboard_series,
    dashboard.asset_series,
    charts.dashboard_publish,
    charts.dashboard_charts,
    medallion.medallion_end_to_end,
    medallion.medallion_restart,
    incremental.silver_market_upsert,
    incremental.silver_news_append,
    incremental.gold_incremental_refresh,
    rescore.sentiment_rescore_backfill,
    rescore.silver_news_model_scoring,
    retraction.news_retraction,
    previews.snapshot_json_scan,
    previews.news_json_scan,
    previews.flatten_map,
    previews.dedup_quotes,
    previews.dedup_news,
    previews.daily_quotes,
    previews.daily_sentiment,
    previews.gold_preview,
    # Data quality
    delivery.layer_reconciliation,
    delivery.quote_conflicts,
    delivery.quote_gaps,
    delivery.approx_quote_age_quantiles,
    gold_checks.gold_quality_checks,
    prices.price_spike_flags,
    prices.reported_change_check,
    quarantine.bronze_market_quarantine,
    quarantine.bronze_news_quarantine,
    responses.snapshot_schema_discovery,
    responses.snapshot_absent_assets,
    scrapes.scrape_health,
    # Prices
    assets.asset_catalog,
    assets.asset_summary,
    breadth.daily_top_movers,
    breadth.market_cap_index,
    daily.daily_candles,
    daily.time_weighted_price,
    daily.rolling_price_stats,
    feeds.snapshot_flatten_currencies,
    feeds.quote_feeds_union,
    # News
    headings.heading_text_extract,
    headings.boilerplate_headings,
    mentions.asset_mentions,
    mentions.asset_comention_rank,
    scores.sentiment_lexicon,
    scores.sentiment_with_modifiers,
    scores.sentiment_custom_scorer,
    scores.sentiment_full_analyser,
    scores.scorer_agreement,
    sightings.headline_lifetimes,
    sightings.first_seen_sentiment,
    sightings.daily_extreme_headlines,
    sightings.source_sentiment_bias,
    sightings.approx_distinct_headlines,
    stories.news_story_groups,
    stories.story_daily_sentiment,
    words.sentiment_word_drivers,
    words.lexicon_coverage,
    words.trending_words,
    words.approx_frequent_phrases,
    # Combined price and news signals
    correlation.price_sentiment_correlation,
    correlation.sentiment_lead_lag,
    correlation.rolling_sentiment_correlation,
    correlation.returns_by_sentiment_sign,
    correlation.sentiment_granger_test,
    events.asset_news_daily_metrics,
    events.headline_price_reaction,
    events.quote_trailing_sentiment,
    series.period_metrics,
    series.local_day_metrics,
    series.daily_series_filled,
    series.smoothed_trends,
    # Models
    asset_models.asset_behaviour_clusters,
    asset_models.approx_asset_peers,
    classifiers.headline_tone_classifier,
    classifiers.price_direction_model,
    lexicons.learned_lexicon,
    lexicons.lexicon_propagation,
    topics.headline_topics,
    # Streaming
    alerts.stream_price_alerts,
    live_headlines.stream_new_headlines,
    live_headlines.stream_sliding_sentiment,
    live_headlines.stream_headline_sessions,
    live_layers.stream_silver_market,
    live_layers.stream_silver_news,
    live_layers.stream_gold_daily_metrics,
    live_layers.stream_medallion,
    live_quotes.stream_latest_quotes,
    live_quotes.stream_mention_next_quote,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
