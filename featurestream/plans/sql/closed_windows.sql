-- Replayed features of windows closed by the final watermark.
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
fronted AS (
    SELECT *, max(row_time) OVER (ORDER BY ingest_time, event_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS watermark
    FROM parsed
),
valid AS (SELECT * FROM fronted WHERE row_time IS NOT NULL),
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
user_pairs AS (
    SELECT v.*, time_bucket(INTERVAL '1 minute', row_time) AS window_start,
           time_bucket(INTERVAL '1 minute', row_time) + INTERVAL '1 minute' AS window_end
    FROM valid v WHERE user_id IS NOT NULL
),
hop_pairs AS (
    SELECT v.*, time_bucket(INTERVAL '5 minutes', row_time) - to_minutes(k) AS window_start,
           time_bucket(INTERVAL '5 minutes', row_time) - to_minutes(k) + INTERVAL '15 minutes' AS window_end
    FROM valid v, (SELECT unnest([0, 5, 10]) AS k) ks
    WHERE content_id IS NOT NULL
),
users AS (
    SELECT user_id, window_start, window_end,
           count(*) FILTER (WHERE event_type = 'click')::DOUBLE / count(*) AS click_rate,
           CASE WHEN count(dwell_time_ms) > 0 THEN
         CAST(CASE WHEN sum(dwell_time_ms::BIGINT) >= 0
                   THEN sum(dwell_time_ms::BIGINT) // count(dwell_time_ms)
                   ELSE -((-sum(dwell_time_ms::BIGINT)) // count(dwell_time_ms)) END AS INTEGER) END AS avg_dwell_time, max(row_time) AS computed_at
    FROM user_pairs WHERE (watermark IS NULL OR window_end > watermark) GROUP BY user_id, window_start, window_end
),
contents AS (
    SELECT content_id, window_start, window_end,
           CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN 0.0
                ELSE count(*) FILTER (WHERE event_type IN ('like', 'share'))::DOUBLE
                     / count(*) FILTER (WHERE event_type = 'view') END AS engagement_rate,
           max(row_time) AS computed_at
    FROM hop_pairs WHERE (watermark IS NULL OR window_end > watermark) GROUP BY content_id, window_start, window_end
),
affinity AS (
    SELECT u.user_id, coalesce(d.category, 'Unknown') AS category, window_start, window_end,
           count(*) AS score, max(row_time) AS computed_at
    FROM user_pairs u LEFT JOIN dim d ON u.content_id = d.content_id
    WHERE (watermark IS NULL OR window_end > watermark) GROUP BY ALL
),
replayed AS (
    SELECT 'click_rate' AS feature_name, user_id AS entity_key, NULL::VARCHAR AS category,
           window_start, window_end, click_rate AS value, computed_at FROM users
    UNION ALL
    SELECT 'avg_dwell_time', user_id, NULL, window_start, window_end, avg_dwell_time::DOUBLE, computed_at FROM users
    UNION ALL
    SELECT 'engagement_rate', content_id, NULL, window_start, window_end, engagement_rate, computed_at FROM contents
    UNION ALL
    SELECT 'category_affinity_score', user_id, category, window_start, window_end, score::DOUBLE, computed_at FROM affinity
)
SELECT * FROM replayed
WHERE window_end <= (SELECT max(row_time) - INTERVAL 30 SECOND FROM valid)
