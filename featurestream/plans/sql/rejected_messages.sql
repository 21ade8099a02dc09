-- Event messages that cannot be accepted, with the reason.
WITH j AS (
    SELECT *, try(json(msg_value)) AS body FROM event_messages
),
d AS (
    SELECT *,
        CASE WHEN body IS NULL OR json_type(body) <> 'OBJECT' THEN 'malformed'
             WHEN body->>'timestamp' IS NULL THEN 'missing_timestamp'
             WHEN NOT regexp_full_match(body->>'timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
                  OR try_strptime(regexp_replace(body->>'timestamp', 'Z$', ''), '%Y-%m-%dT%H:%M:%S') IS NULL
                  THEN 'bad_timestamp' END AS reason
    FROM j
)
SELECT msg_id, topic_partition, partition_offset, msg_value, reason FROM d WHERE reason IS NOT NULL
