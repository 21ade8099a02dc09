-- Freshness of every latest record at 2026-03-11 00:00:00.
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
aged AS (SELECT *, CASE WHEN regexp_full_match(computed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          THEN date_diff('second', try_strptime(computed_at, '%Y-%m-%d %H:%M:%S'), TIMESTAMP '2026-03-11 00:00:00') END AS age_seconds FROM latest)
SELECT entity_id, computed_at, age_seconds, CASE WHEN age_seconds IS NULL THEN 'unknown' WHEN age_seconds < 120 THEN age_seconds || 's ago'
            ELSE (age_seconds // 60) || 'm ago' END AS freshness, CASE WHEN age_seconds IS NOT NULL AND age_seconds < 120 THEN 'green' ELSE 'orange' END AS colour FROM aged
