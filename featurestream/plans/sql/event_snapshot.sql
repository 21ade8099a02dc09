-- The first 10000 distinct events in arrival order.
WITH distinct_events AS (
    SELECT * FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY ingest_time) = 1
)
SELECT event_seq, user_id, content_id, event_type, dwell_time_ms, event_ts,
       ingest_time AT TIME ZONE 'UTC' AS ingest_time
FROM distinct_events
ORDER BY ingest_time, event_seq
LIMIT 10000
