"""Event-time parsing and the text forms of times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The wire form of an event time: yyyy-MM-ddTHH:mm:ss with two-digit fields and
# at most one trailing 'Z'. Fractions, offsets, spaces and other digits fail.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# The store's text form of a time, also the only form the monitor accepts.
STORE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
STORE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Wire form written back into event messages.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_event_time(text: Column) -> Column:
    """UTC timestamp of a wire event time, or null when it is not exactly the wire form.

    The shape check runs first so that lenient parsing can never accept a
    fraction or an offset; the parse then rejects impossible calendar times.
    Past the shape check the first 19 characters are the time without its 'Z'.
    """
    return F.when(
        text.rlike(EVENT_TIME_SHAPE),
        F.try_to_timestamp(F.substring(text, 1, 19), F.lit(EVENT_TIME_FORMAT)),
    )


def parse_store_time(text: Column) -> Column:
    """UTC timestamp of a store time 'yyyy-MM-dd HH:mm:ss', null for any other text."""
    return F.when(
        text.rlike(STORE_TIME_SHAPE),
        F.try_to_timestamp(text, F.lit(STORE_TIME_FORMAT)),
    )


def store_time_text(ts: Column) -> Column:
    """The store's text form of a timestamp."""
    return F.date_format(ts, STORE_TIME_FORMAT)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in whole seconds, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        -F.floor(-micros / 1_000_000)
    ).cast("bigint")
