-- Pairs and unmatched requests for several join window sizes.
WITH q AS (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM requests WHERE record_key IS NOT NULL AND payload IS NOT NULL),
r AS (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM replies WHERE record_key IS NOT NULL AND payload IS NOT NULL),
w AS (SELECT unnest([1, 5, 60, 3600]) AS window_seconds),
per AS (
    SELECT w.window_seconds, q.partition_id, q.log_offset, count(r.log_offset) AS n
    FROM w CROSS JOIN q
    LEFT JOIN r ON q.record_key = r.record_key
     AND abs(epoch_us(r.event_ts) - epoch_us(q.event_ts)) <= w.window_seconds::BIGINT * 1000000
    GROUP BY 1, 2, 3
)
SELECT window_seconds::BIGINT AS window_seconds, sum(n)::BIGINT AS n_pairs, count(*) FILTER (WHERE n = 0) AS n_unmatched
FROM per GROUP BY 1
