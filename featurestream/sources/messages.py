"""Decoding of raw event messages (the event topic's key/value frames).

A message is accepted when its value is a JSON object and its ``timestamp``
field is a readable wire event time. Every field is first read as text with
a fixed schema, never inferred; the decoder then types it. A bad message
never fails the scan: it is tagged with a reason and routed to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurestream.functions.times import parse_event_time
from featurestream.schemas import EVENT_MESSAGE_BODY

_BODIES = T.ArrayType(EVENT_MESSAGE_BODY)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A usable dwell time: a JSON integer or a string of digits, with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

ACCEPTED_COLUMNS = [
    "msg_id",
    "user_id",
    "content_id",
    "event_type",
    "dwell_time_ms",
    "event_ts",
    "row_time",
    "ingest_time",
]
REJECTED_COLUMNS = ["msg_id", "topic_partition", "partition_offset", "msg_value", "reason"]


def integer_field(text: Column) -> Column:
    """An int from JSON integer text; null for fractions, words, blanks or out-of-range values."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(T.IntegerType()))


def decode(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Adds the decoded fields and ``reason`` (null when the message is accepted).

    reason is 'malformed' when the value is null or not a JSON object,
    'missing_timestamp' when the timestamp field is absent or null, and
    'bad_timestamp' when it is not a readable wire event time.

    Spark's parser stops at the end of an object and ignores what follows. As
    the single element of an array the value must be one object and nothing
    else. The generator around the parser keeps Catalyst from repeating it in
    every expression that uses a field.
    """
    bodies = F.from_json(F.concat(F.lit("["), F.col(value_col), F.lit("]")), _BODIES, _STRICT)
    parsed = messages.select("*", F.explode(F.array(bodies)).alias("_bodies")).withColumn(
        "_body", F.when(F.size("_bodies") == 1, F.get("_bodies", F.lit(0)))
    )
    is_object = F.col("_body").isNotNull()
    ts = F.col("_body.timestamp")
    row_time = parse_event_time(ts)
    reason = (
        F.when(~is_object, F.lit("malformed"))
        .when(ts.isNull(), F.lit("missing_timestamp"))
        .when(row_time.isNull(), F.lit("bad_timestamp"))
    )
    return parsed.select(
        "*",
        F.col("_body.user_id").alias("user_id"),
        F.col("_body.content_id").alias("content_id"),
        F.col("_body.event_type").alias("event_type"),
        integer_field(F.col("_body.dwell_time_ms")).alias("dwell_time_ms"),
        ts.alias("event_ts"),
        row_time.alias("row_time"),
        reason.alias("reason"),
    ).drop("_body", "_bodies")


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def feature_log(frames: DataFrame) -> DataFrame:
    """The feature topic's messages as the monitor reads them: its changelog.

    A message without a value, or one that isn't a JSON object, has four null fields.
    """
    fields = ["entity_id", "feature_name", "feature_value", "computed_at"]
    body = F.from_json("msg_value", ", ".join(f"{c} string" for c in fields)).alias("body")
    return frames.select("topic_partition", F.col("partition_offset").alias("log_offset"), F.col("ingest_time").alias("written_at"), body).select(
        "log_offset", "topic_partition", *(f"body.{c}" for c in fields), "written_at"
    )
