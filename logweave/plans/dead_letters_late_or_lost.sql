-- Requests without a reply in time, with the first reply that came later, if any.
-- DuckDB dialect; tables are views named after the topic tables.
WITH q AS (
    SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM requests WHERE record_key IS NOT NULL AND payload IS NOT NULL
),
a AS (
    SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM replies WHERE record_key IS NOT NULL AND payload IS NOT NULL
),
dead AS (
    SELECT * FROM q
    WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.record_key = q.record_key AND abs(epoch_us(a.event_ts) - epoch_us(q.event_ts)) <= 5000000)
)
SELECT DISTINCT ON (d.partition_id, d.log_offset)
       d.partition_id AS req_partition_id, d.log_offset AS req_log_offset, d.record_key,
       CASE WHEN a.log_offset IS NULL THEN 'lost' ELSE 'late' END AS resolution,
       a.partition_id AS reply_partition_id, a.log_offset AS reply_log_offset, a.payload AS reply_payload,
       CAST(floor((epoch_us(a.event_ts) - epoch_us(d.event_ts)) / 1000) AS BIGINT) AS delay_ms
FROM dead d LEFT JOIN a ON a.record_key = d.record_key AND epoch_us(a.event_ts) > epoch_us(d.event_ts) + 5000000
ORDER BY d.partition_id, d.log_offset, a.event_ts, a.partition_id, a.log_offset
