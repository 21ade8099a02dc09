-- Event count per user, content category and one-minute window.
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
)
SELECT v.user_id, coalesce(d.category, 'Unknown') AS category,
       time_bucket(INTERVAL '1 minute', v.row_time) AS window_start,
       time_bucket(INTERVAL '1 minute', v.row_time) + INTERVAL '1 minute' AS window_end,
       count(*) AS category_affinity_score,
       max(v.row_time) AS computed_at
FROM valid v LEFT JOIN dim d ON v.content_id = d.content_id
WHERE v.user_id IS NOT NULL
GROUP BY ALL
