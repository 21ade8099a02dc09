-- Each distinct event with the category of the newest change logged by its arrival.
WITH distinct_events AS (
    SELECT * FROM user_events
    QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY ingest_time) = 1
),
candidates AS (
    SELECT e.event_seq, c.category, c.change_offset
    FROM distinct_events e JOIN content_changes c
      ON c.content_id = e.content_id AND c.logged_at <= e.ingest_time
),
best AS (
    SELECT event_seq, coalesce(category, 'Unknown') AS category FROM candidates
    QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY change_offset DESC) = 1
)
SELECT e.event_seq, e.content_id, b.category
FROM distinct_events e LEFT JOIN best b ON e.event_seq = b.event_seq
