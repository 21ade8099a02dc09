-- Valid events by lateness behind the arrival-order front.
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
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM parsed
),
tagged AS (
    SELECT *, front - INTERVAL 30 SECOND AS watermark,
           time_bucket(INTERVAL '1 minute', row_time) + INTERVAL '1 minute' AS end_1m,
           time_bucket(INTERVAL '1 hour', row_time) + INTERVAL '1 hour' AS end_1h,
           time_bucket(INTERVAL '5 minutes', row_time) + INTERVAL '5 minutes' AS end_hop_first,
           time_bucket(INTERVAL '5 minutes', row_time) + INTERVAL '15 minutes' AS end_hop_last,
           CASE WHEN front IS NULL OR front < row_time THEN 0
                ELSE date_diff('second', row_time, front) END AS lateness
    FROM fronted
),
valid AS (SELECT * FROM tagged WHERE row_time IS NOT NULL),
buckets AS (SELECT * FROM (VALUES ('0-30s'), ('31-90s'), ('over 90s')) b(bucket)),
labelled AS (
    SELECT CASE WHEN lateness <= 30 THEN '0-30s' WHEN lateness <= 90 THEN '31-90s' ELSE 'over 90s' END AS bucket, *
    FROM valid
)
SELECT b.bucket,
       count(l.event_seq) AS events,
       count(*) FILTER (WHERE l.row_time < l.watermark) AS behind_watermark,
       count(*) FILTER (WHERE l.end_1m <= l.watermark) AS dropped_1m,
       count(*) FILTER (WHERE l.end_hop_first <= l.watermark) AS missed_hop
FROM buckets b LEFT JOIN labelled l ON b.bucket = l.bucket
GROUP BY b.bucket
