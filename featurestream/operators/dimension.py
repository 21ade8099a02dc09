"""The content dimension: content id to category.

The metadata topic is a changelog keyed by content id. Its snapshot keeps,
per content id, the row with the greatest change offset (log order). Events
are enriched with an equi-join on the exact content id text; a null or
unknown id gets the category 'Unknown'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurestream.operators.scan import carry_forward

UNKNOWN = "Unknown"


def content_dimension(changes: DataFrame, fallback: DataFrame) -> DataFrame:
    """Latest category per content id, or the fallback dimension when the log has no usable row.

    ``max_by`` is an ordinary aggregate, so Spark combines it per partition
    before the exchange on content_id: a content id with many changes costs
    one partial row per input partition. The fallback rows pass an
    uncorrelated NOT EXISTS filter on the snapshot, so they appear only when
    the snapshot is empty and are never merged key by key. The plan is
    declarative; nothing is collected to Spark's driver.
    """
    usable = changes.filter(F.col("content_id").isNotNull() & (F.col("content_id") != ""))
    latest = usable.groupBy("content_id").agg(
        F.max_by(F.col("category"), F.col("change_offset")).alias("category")
    )
    snapshot = latest.select(
        "content_id", F.coalesce(F.col("category"), F.lit(UNKNOWN)).alias("category")
    )
    defaults = fallback.select("content_id", "category").where(~snapshot.exists())
    return snapshot.unionByName(defaults)


def with_category(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Adds ``category`` to each event: a left equi-join on content_id, 'Unknown' on a miss.

    The dimension has one row per content id, so no event is lost or
    duplicated. No broadcast hint is given: the dimension grows with the
    catalogue, so Spark broadcasts it only when its measured size is under
    the broadcast threshold, and otherwise plans a sort-merge join whose hot
    content ids adaptive execution splits.
    """
    dim = dimension.select(
        F.col("content_id").alias("_dim_content_id"), F.col("category").alias("_dim_category")
    )
    joined = events.join(dim, events["content_id"] == dim["_dim_content_id"], "left")
    return joined.withColumn(
        "category", F.coalesce(F.col("_dim_category"), F.lit(UNKNOWN))
    ).drop("_dim_content_id", "_dim_category")


def register_category_function(
    spark: SparkSession, dimension: DataFrame, view_name: str = "content_dimension",
    function_name: str = "get_category",
) -> str:
    """Registers ``get_category(content_id)`` for SQL callers.

    It is a SQL function over a view of the dimension, so Catalyst turns each
    call into a join and the function can be used as a grouping key.
    Returns the function name.
    """
    dimension.createOrReplaceTempView(view_name)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(cid STRING)
        RETURNS STRING
        RETURN coalesce(
            (SELECT max(d.category) FROM {view_name} d WHERE d.content_id = cid),
            '{UNKNOWN}')
        """
    )
    return function_name


def with_category_as_arrived(
    events: DataFrame, changes: DataFrame, time_col: str = "ingest_time"
) -> DataFrame:
    """Adds ``category`` as known when each event arrived (an as-of join).

    The category is that of the metadata change with the greatest offset
    logged at or before the event's arrival, 'Unknown' if that category is
    null; null when there is no such change or the content id is null.
    """
    change = F.struct("change_offset", "category")
    known = carry_forward(events, F.col(time_col), changes, F.col("logged_at"), change, ["content_id"], "_change")
    category = F.when(F.col("_change").isNotNull(), F.coalesce(F.col("_change.category"), F.lit(UNKNOWN)))
    return known.withColumn("category", category).drop("_change")
