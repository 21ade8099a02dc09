"""Monitoring jobs over the feature changelog.

Each report takes ``(spark, tables_dir)``, and an ``as_of`` time if it tells
ages, and reads the whole changelog. ``kept_monitor`` keeps the same reports
current from one refresh to the next.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.operators import monitor
from featurestream.session import prepare
from featurestream.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-11 00:00:00"
DEFAULT_QUERY = " U0000001 "


def _as_of(as_of: str | datetime):
    return F.lit(as_of).cast("timestamp")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return monitor.decode_messages(read_table(spark, tables_dir, "feature_log"))


def decode_feature_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog as the monitor reads it: no empty messages, no null keys."""
    return _messages(spark, tables_dir)


def feature_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest record per feature key, by log order."""
    return monitor.latest_per_key(_messages(spark, tables_dir))


def entity_search(spark: SparkSession, tables_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    """Latest records whose key contains ``q``, ignoring case and surrounding spaces."""
    return monitor.search(feature_latest(spark, tables_dir), q)


def feature_freshness(
    spark: SparkSession, tables_dir: str, as_of: str | datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Freshness label and colour of every latest record at ``as_of``."""
    fresh = monitor.with_freshness(feature_latest(spark, tables_dir), _as_of(as_of))
    return fresh.select("entity_id", "computed_at", "age_seconds", "freshness", "colour")


def feature_newest_computed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest well-formed computed_at per feature name over the latest records."""
    return monitor.newest_computed(feature_latest(spark, tables_dir))


def freshness_board(
    spark: SparkSession, tables_dir: str, as_of: str | datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The four tracked features: fresh, stale or awaiting data."""
    return monitor.board(monitor.newest_computed(feature_latest(spark, tables_dir)), _as_of(as_of))


def store_health(
    spark: SparkSession, tables_dir: str, as_of: str | datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Messages received, keys tracked, last update and update lag."""
    return monitor.health(_messages(spark, tables_dir), _as_of(as_of))


def approx_keys_per_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys per feature name in the changelog."""
    return monitor.approx_keys(_messages(spark, tables_dir))
