-- Latest category per content id, or the fallback when the log has no usable row.
WITH snapshot AS (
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
SELECT * FROM dim
