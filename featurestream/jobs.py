"""Every job of the library by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from featurestream.plans import events, features, ingest, kept_monitor, lateness, monitor, replay, serving, store
from featurestream.streaming import folds, live, native

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Validation and encoding of landed events
    "valid_events": events.valid_events,
    "invalid_events": events.invalid_events,
    "event_snapshot": events.event_snapshot,
    "encode_event_messages": events.encode_event_messages,
    "encode_content_messages": events.encode_content_messages,
    # Batch features
    "click_rate": features.click_rate,
    "avg_dwell_time": features.avg_dwell_time,
    "avg_dwell_time_exact": features.avg_dwell_time_exact,
    "user_features_hourly": features.user_features_hourly,
    "engagement_rate": features.engagement_rate,
    "category_affinity": features.category_affinity,
    "category_affinity_hourly": features.category_affinity_hourly,
    "feature_records": features.feature_records,
    # Content dimension and enrichment
    "content_dimension_snapshot": features.content_dimension_snapshot,
    "enrich_category": features.enrich_category,
    "category_lookup_function": features.category_lookup_function,
    "enrich_as_arrived": features.enrich_as_arrived,
    # Store
    "backfill_feature_store": store.backfill_feature_store,
    # Message ingest
    "ingest_event_messages": ingest.ingest_event_messages,
    "rejected_messages": ingest.rejected_messages,
    # Late data
    "lateness_buckets": lateness.lateness_buckets,
    "drop_rate_by_window": lateness.drop_rate_by_window,
    "drops_by_user": lateness.drops_by_user,
    "event_log_profile": lateness.event_log_profile,
    "watermark_timeline": lateness.watermark_timeline,
    "lateness_quantiles": lateness.lateness_quantiles,
    "lateness_by_hour": lateness.lateness_by_hour,
    "watermark_lag": lateness.watermark_lag,
    "replay_training_features": replay.replay_training_features,
    "closed_windows": replay.closed_windows,
    "feature_skew_report": replay.feature_skew_report,
    "skew_summary": replay.skew_summary,
    "late_event_correction": replay.late_event_correction,
    "features_at_event": serving.features_at_event,
    "live_feature_lag": serving.live_feature_lag,
    "delay_tradeoff": serving.delay_tradeoff,
    "live_state_size": serving.live_state_size,
    # Monitor
    "decode_feature_messages": monitor.decode_feature_messages,
    "feature_latest": monitor.feature_latest,
    "entity_search": monitor.entity_search,
    "feature_freshness": monitor.feature_freshness,
    "feature_newest_computed": monitor.feature_newest_computed,
    "freshness_board": monitor.freshness_board,
    "store_health": monitor.store_health,
    "freshness_history": kept_monitor.freshness_history,
    "approx_keys_per_feature": monitor.approx_keys_per_feature,
    "monitor_refresh": kept_monitor.monitor_refresh,
    # Streaming
    "stream_feature_changelog": live.stream_feature_changelog,
    "stream_feature_store": live.stream_feature_store,
    "publish_feature_messages": live.publish_feature_messages,
    "correction_store_view": live.correction_store_view,
    "topic_feature_store": live.topic_feature_store,
    "topic_monitor_history": live.topic_monitor_history,
    "job_metrics_topic": live.job_metrics_topic,
    "stream_user_features": live.stream_user_features,
    "stream_user_features_hourly": live.stream_user_features_hourly,
    "stream_engagement": live.stream_engagement,
    "stream_affinity": live.stream_affinity,
    "stream_dropped_count": live.stream_dropped_count,
    "stream_late_side_output": live.stream_late_side_output,
    "stream_features_native_watermark": native.run_native_job,
    "stream_ingest_events": folds.stream_ingest_events,
    "stream_content_dimension": folds.stream_content_dimension,
    "stream_feature_latest": folds.stream_feature_latest,
    "stream_enrich_as_arrived": folds.stream_enrich_as_arrived,
}
