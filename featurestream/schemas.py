"""Fixed schemas of the engine's inputs and outputs. Nothing is inferred."""

from pyspark.sql import types as T

USER_EVENTS = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("content_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("dwell_time_ms", T.IntegerType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

EVENT_MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("partition_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

CONTENT_CHANGES = T.StructType(
    [
        T.StructField("change_offset", T.LongType()),
        T.StructField("content_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("creator_id", T.StringType()),
        T.StructField("publish_ts", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

FEATURE_LOG = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("feature_name", T.StringType()),
        T.StructField("feature_value", T.StringType()),
        T.StructField("computed_at", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

FALLBACK_CATEGORIES = T.StructType(
    [
        T.StructField("content_id", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

# The JSON body of an event message. Every field is read as text so that the
# decoder, not the JSON reader, decides what a usable value is.
EVENT_MESSAGE_BODY = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("content_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("dwell_time_ms", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

# A validated, typed event: what every feature job consumes.
EVENTS = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("content_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("dwell_time_ms", T.IntegerType()),
        T.StructField("row_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "user_events": USER_EVENTS,
    "event_messages": EVENT_MESSAGES,
    "content_changes": CONTENT_CHANGES,
    "feature_log": FEATURE_LOG,
    "fallback_categories": FALLBACK_CATEGORIES,
}
