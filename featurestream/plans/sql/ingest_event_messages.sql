-- Accepted event messages as typed events.
WITH j AS (
    SELECT *, try(json(msg_value)) AS body FROM event_messages
),
d AS (
    SELECT *,
        CASE WHEN body IS NULL OR json_type(body) <> 'OBJECT' THEN 'malformed'
             WHEN body->>'timestamp' IS NULL THEN 'missing_timestamp'
             WHEN NOT regexp_full_match(body->>'timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
                  OR try_strptime(regexp_replace(body->>'timestamp', 'Z$', ''), '%Y-%m-%dT%H:%M:%S') IS NULL
                  THEN 'bad_timestamp' END AS reason
    FROM j
)
SELECT msg_id, body->>'user_id' AS user_id, body->>'content_id' AS content_id, body->>'event_type' AS event_type,
       CASE WHEN regexp_full_match(body->>'dwell_time_ms', '[+-]?[0-9]+') THEN try_cast(body->>'dwell_time_ms' AS INTEGER) END AS dwell_time_ms,
       body->>'timestamp' AS event_ts,
       strptime(regexp_replace(body->>'timestamp', 'Z$', ''), '%Y-%m-%dT%H:%M:%S') AS row_time,
       ingest_time AT TIME ZONE 'UTC' AS ingest_time
FROM d WHERE reason IS NULL
