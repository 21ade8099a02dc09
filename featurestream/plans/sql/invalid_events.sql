-- Distinct events whose event time cannot be read, with the reason.
WITH distinct_events AS (
    SELECT * FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY ingest_time) = 1
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
             THEN try_strptime(regexp_replace(event_ts, 'Z$', ''), '%Y-%m-%dT%H:%M:%S') END AS row_time
    FROM distinct_events
),
valid AS (SELECT * FROM parsed WHERE row_time IS NOT NULL)
SELECT event_seq, event_ts,
       CASE WHEN event_ts IS NULL THEN 'missing_timestamp' ELSE 'bad_timestamp' END AS reason
FROM parsed WHERE row_time IS NULL
