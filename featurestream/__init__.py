"""featurestream: an event-time feature engine on Apache Spark.

User-interaction events are turned into windowed machine-learning features
(click rate, dwell time, content engagement, category affinity), kept in a
keyed feature store, monitored for freshness and analysed for late data.
Every feature is one DataFrame-to-DataFrame function that runs unchanged in
batch (backfill, replay) and under Structured Streaming (the live job).
"""

__version__ = "0.1.0"
