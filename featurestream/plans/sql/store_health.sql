-- Store counters and update lag at 2026-03-11 00:00:00.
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
c AS (SELECT count(*) AS total_messages, count(DISTINCT entity_id) AS tracked_keys, max(written_at) AS last_update FROM decoded)
SELECT total_messages, tracked_keys, last_update,
       CAST(trunc(epoch_us(TIMESTAMP '2026-03-11 00:00:00' - last_update) / 1000000) AS BIGINT) AS lag_seconds,
       CASE WHEN last_update IS NULL THEN 'orange'
            WHEN trunc(epoch_us(TIMESTAMP '2026-03-11 00:00:00' - last_update) / 1000000) > 120 THEN 'red'
            WHEN trunc(epoch_us(TIMESTAMP '2026-03-11 00:00:00' - last_update) / 1000000) > 30 THEN 'orange'
            ELSE 'green' END AS lag_status
FROM c
