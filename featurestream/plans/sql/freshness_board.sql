-- The four tracked features: fresh, stale or awaiting data.
WITH decoded AS (
    SELECT log_offset, coalesce(entity_id, '') AS entity_id, feature_name, feature_value, computed_at,
           written_at AT TIME ZONE 'UTC' AS written_at
    FROM feature_log
    WHERE NOT (entity_id IS NULL AND feature_name IS NULL AND feature_value IS NULL AND computed_at IS NULL)
),
latest AS (
    SELECT * FROM decoded
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY log_offset DESC) = 1
),
tracked AS (SELECT * FROM (VALUES ('click_rate'), ('avg_dwell_time'), ('engagement_rate'), ('category_affinity_score')) t(feature_name)),
newest AS (
    SELECT t.feature_name, count(l.entity_id) AS records,
           max(l.computed_at) FILTER (WHERE regexp_full_match(l.computed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) AS computed_at
    FROM tracked t LEFT JOIN latest l ON l.feature_name = t.feature_name
    GROUP BY t.feature_name
),
aged AS (SELECT *, CASE WHEN regexp_full_match(computed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          THEN date_diff('second', try_strptime(computed_at, '%Y-%m-%d %H:%M:%S'), TIMESTAMP '2026-03-11 00:00:00') END AS age_seconds FROM newest)
SELECT feature_name, computed_at AS newest_computed_at,
       CASE WHEN records > 0 THEN CASE WHEN age_seconds IS NULL THEN 'unknown' WHEN age_seconds < 120 THEN age_seconds || 's ago'
            ELSE (age_seconds // 60) || 'm ago' END END AS freshness,
       CASE WHEN records > 0 THEN CASE WHEN age_seconds IS NOT NULL AND age_seconds < 120 THEN 'green' ELSE 'orange' END END AS colour,
       CASE WHEN records = 0 THEN 'awaiting data' WHEN CASE WHEN age_seconds IS NOT NULL AND age_seconds < 120 THEN 'green' ELSE 'orange' END = 'green' THEN 'fresh' ELSE 'stale' END AS status
FROM aged
