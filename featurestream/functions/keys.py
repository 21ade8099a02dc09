"""Feature keys and feature names of the store's records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK_RATE = "click_rate"
AVG_DWELL_TIME = "avg_dwell_time"
ENGAGEMENT_RATE = "engagement_rate"
CATEGORY_AFFINITY = "category_affinity_score"

# The four features the store tracks, in the monitor's order.
TRACKED_FEATURES = [CLICK_RATE, AVG_DWELL_TIME, ENGAGEMENT_RATE, CATEGORY_AFFINITY]

# The affinity key ends in a suffix that differs from its feature name.
AFFINITY_KEY_SUFFIX = "category_affinity"


def user_key(user_id: Column, feature_name: str) -> Column:
    """'<user>:<feature>'; null when the user is null (concat propagates null)."""
    return F.concat(user_id, F.lit(":" + feature_name))


def content_key(content_id: Column) -> Column:
    return F.concat(content_id, F.lit(":" + ENGAGEMENT_RATE))


def affinity_key(user_id: Column, category: Column) -> Column:
    return F.concat(user_id, F.lit(":"), category, F.lit(":" + AFFINITY_KEY_SUFFIX))
