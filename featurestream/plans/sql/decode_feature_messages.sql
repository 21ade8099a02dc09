-- The feature changelog without empty messages, a missing key as ''.
WITH decoded AS (
    SELECT log_offset, coalesce(entity_id, '') AS entity_id, feature_name, feature_value, computed_at,
           written_at AT TIME ZONE 'UTC' AS written_at
    FROM feature_log
    WHERE NOT (entity_id IS NULL AND feature_name IS NULL AND feature_value IS NULL AND computed_at IS NULL)
),
latest AS (
    SELECT * FROM decoded
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY log_offset DESC) = 1
)
SELECT * FROM decoded
