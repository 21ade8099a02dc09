-- Likes plus shares per view, per content item and 15-minute window sliding by 5.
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
valid AS (SELECT * FROM parsed WHERE row_time IS NOT NULL),
hops AS (
    SELECT v.*, time_bucket(INTERVAL '5 minutes', row_time) - to_minutes(k) AS window_start
    FROM valid v, (SELECT unnest([0, 5, 10]) AS k) ks
    WHERE content_id IS NOT NULL
)
SELECT content_id, window_start, window_start + INTERVAL '15 minutes' AS window_end,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE event_type IN ('like', 'share'))::DOUBLE / count(*) FILTER (WHERE event_type = 'view') END
           AS engagement_rate,
       max(row_time) AS computed_at
FROM hops
GROUP BY content_id, window_start
