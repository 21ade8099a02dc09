"""JSON encoding of messages: keyed records for the event and feature topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null fields are written as JSON null rather than left out.
KEEP_NULLS = {"ignoreNullFields": "false"}


def json_object(*fields: Column) -> Column:
    """A JSON object of the given named columns, nulls kept."""
    return F.to_json(F.struct(*fields), KEEP_NULLS)
