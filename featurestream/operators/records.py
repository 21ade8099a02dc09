"""Feature rows in long form, and the store's four-string records.

The typed long form has one row per feature, entity and window:
``feature_name, entity_key, category, window_start, window_end, value,
computed_at``. ``entity_key`` is the user for the user features and the
affinity, the content id for engagement; ``category`` is set for the
affinity only. The store record is the serving form of the same row:
``entity_id, feature_name, feature_value, computed_at`` as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurestream.functions import keys
from featurestream.functions.times import store_time_text
from featurestream.operators.features import (
    click_rate_of,
    engagement_rate_of,
    truncated_mean_of,
)

LONG_COLUMNS = [
    "feature_name",
    "entity_key",
    "category",
    "window_start",
    "window_end",
    "value",
    "computed_at",
]

RECORD_COLUMNS = ["entity_id", "feature_name", "feature_value", "computed_at"]

# Features whose value is an integer; their text form has no fraction.
INTEGER_FEATURES = [keys.AVG_DWELL_TIME, keys.CATEGORY_AFFINITY]


def user_rows(activity: DataFrame) -> DataFrame:
    """Click-rate and dwell rows from one user-activity aggregate (two rows per window)."""
    null_category = F.lit(None).cast("string")
    rows = F.array(
        F.struct(
            F.lit(keys.CLICK_RATE).alias("feature_name"),
            click_rate_of(F.col("clicks"), F.col("events")).alias("value"),
        ),
        F.struct(
            F.lit(keys.AVG_DWELL_TIME).alias("feature_name"),
            truncated_mean_of(F.col("dwell_sum"), F.col("dwell_count"))
            .cast("double")
            .alias("value"),
        ),
    )
    return activity.select(
        F.col("user_id").alias("entity_key"),
        null_category.alias("category"),
        "window_start",
        "window_end",
        "computed_at",
        F.inline(rows),
    ).select(*LONG_COLUMNS)


def content_rows(activity: DataFrame) -> DataFrame:
    return activity.select(
        F.lit(keys.ENGAGEMENT_RATE).alias("feature_name"),
        F.col("content_id").alias("entity_key"),
        F.lit(None).cast("string").alias("category"),
        "window_start",
        "window_end",
        engagement_rate_of(F.col("engaged"), F.col("views")).alias("value"),
        "computed_at",
    )


def affinity_rows(affinity: DataFrame) -> DataFrame:
    return affinity.select(
        F.lit(keys.CATEGORY_AFFINITY).alias("feature_name"),
        F.col("user_id").alias("entity_key"),
        "category",
        "window_start",
        "window_end",
        F.col("category_affinity_score").cast("double").alias("value"),
        "computed_at",
    )


def long_rows(user_activity: DataFrame, content_activity: DataFrame, affinity: DataFrame) -> DataFrame:
    """All four features as one long table (a UNION ALL of three aggregates)."""
    return user_rows(user_activity).unionByName(content_rows(content_activity)).unionByName(
        affinity_rows(affinity)
    )


def entity_id_of(feature_name: Column, entity_key: Column, category: Column) -> Column:
    """The store key: '<user>:click_rate', '<user>:avg_dwell_time',
    '<content>:engagement_rate' or '<user>:<category>:category_affinity'."""
    return (
        F.when(feature_name == keys.CATEGORY_AFFINITY, keys.affinity_key(entity_key, category))
        .when(feature_name == keys.ENGAGEMENT_RATE, keys.content_key(entity_key))
        .otherwise(F.concat(entity_key, F.lit(":"), feature_name))
    )


def value_text(feature_name: Column, value: Column) -> Column:
    """The value as the store writes it: integers without a fraction, ratios as doubles."""
    return F.when(
        feature_name.isin(INTEGER_FEATURES), value.cast("bigint").cast("string")
    ).otherwise(value.cast("string"))


def to_records(rows: DataFrame, keep_window: bool = True) -> DataFrame:
    """Long rows to store records; rows without a key (null entity) are left out."""
    cols = [
        entity_id_of(F.col("feature_name"), F.col("entity_key"), F.col("category")).alias(
            "entity_id"
        ),
        "feature_name",
        value_text(F.col("feature_name"), F.col("value")).alias("feature_value"),
        store_time_text(F.col("computed_at")).alias("computed_at"),
    ]
    if keep_window:
        cols += ["window_start", "window_end"]
    return rows.filter(F.col("entity_key").isNotNull()).select(*cols)
