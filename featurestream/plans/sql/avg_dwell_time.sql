-- Truncated integer mean dwell per user and one-minute window.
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
SELECT user_id, time_bucket(INTERVAL '1 minute', row_time) AS window_start,
       time_bucket(INTERVAL '1 minute', row_time) + INTERVAL '1 minute' AS window_end,
       CASE WHEN count(dwell_time_ms) > 0 THEN
         CAST(CASE WHEN sum(dwell_time_ms::BIGINT) >= 0
                   THEN sum(dwell_time_ms::BIGINT) // count(dwell_time_ms)
                   ELSE -((-sum(dwell_time_ms::BIGINT)) // count(dwell_time_ms)) END AS INTEGER) END AS avg_dwell_time,
       max(row_time) AS computed_at
FROM valid WHERE user_id IS NOT NULL
GROUP BY user_id, window_start
