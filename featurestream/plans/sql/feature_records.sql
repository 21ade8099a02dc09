-- All four batch features as store records, one per key and window.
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
snapshot AS (
    SELECT content_id, coalesce(category, 'Unknown') AS category
    FROM content_changes
    WHERE content_id IS NOT NULL AND content_id <> ''
    QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY change_offset DESC) = 1
),
dim AS (
    SELECT content_id, category FROM snapshot
    UNION ALL
    SELECT content_id, category FROM fallback_categories WHERE NOT EXISTS (SELECT 1 FROM snapshot)
),
users AS (
    SELECT user_id, time_bucket(INTERVAL '1 minute', row_time) AS window_start,
           count(*) FILTER (WHERE event_type = 'click')::DOUBLE / count(*) AS click_rate,
           CASE WHEN count(dwell_time_ms) > 0 THEN
         CAST(CASE WHEN sum(dwell_time_ms::BIGINT) >= 0
                   THEN sum(dwell_time_ms::BIGINT) // count(dwell_time_ms)
                   ELSE -((-sum(dwell_time_ms::BIGINT)) // count(dwell_time_ms)) END AS INTEGER) END AS avg_dwell_time,
           max(row_time) AS computed_at
    FROM valid WHERE user_id IS NOT NULL GROUP BY user_id, window_start
),
hops AS (
    SELECT v.*, time_bucket(INTERVAL '5 minutes', row_time) - to_minutes(k) AS window_start
    FROM valid v, (SELECT unnest([0, 5, 10]) AS k) ks
    WHERE content_id IS NOT NULL
),
contents AS (
    SELECT content_id, window_start,
           CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN 0.0
                ELSE count(*) FILTER (WHERE event_type IN ('like', 'share'))::DOUBLE / count(*) FILTER (WHERE event_type = 'view') END
               AS engagement_rate,
           max(row_time) AS computed_at
    FROM hops GROUP BY content_id, window_start
),
affinity AS (
    SELECT v.user_id, coalesce(d.category, 'Unknown') AS category,
           time_bucket(INTERVAL '1 minute', v.row_time) AS window_start,
           count(*) AS score, max(v.row_time) AS computed_at
    FROM valid v LEFT JOIN dim d ON v.content_id = d.content_id
    WHERE v.user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id || ':click_rate' AS entity_id, 'click_rate' AS feature_name,
       CAST(click_rate AS VARCHAR) AS feature_value, strftime(computed_at, '%Y-%m-%d %H:%M:%S') AS computed_at,
       window_start, window_start + INTERVAL '1 minute' AS window_end
FROM users
UNION ALL
SELECT user_id || ':avg_dwell_time', 'avg_dwell_time', CAST(avg_dwell_time AS VARCHAR),
       strftime(computed_at, '%Y-%m-%d %H:%M:%S'), window_start, window_start + INTERVAL '1 minute'
FROM users
UNION ALL
SELECT content_id || ':engagement_rate', 'engagement_rate', CAST(engagement_rate AS VARCHAR),
       strftime(computed_at, '%Y-%m-%d %H:%M:%S'), window_start, window_start + INTERVAL '15 minutes'
FROM contents
UNION ALL
SELECT user_id || ':' || category || ':category_affinity', 'category_affinity_score', CAST(score AS VARCHAR),
       strftime(computed_at, '%Y-%m-%d %H:%M:%S'), window_start, window_start + INTERVAL '1 minute'
FROM affinity
