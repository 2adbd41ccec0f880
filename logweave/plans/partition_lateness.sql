-- Out-of-order records per topic partition against the partition's running stream time.
WITH r AS (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes),
s AS (
    SELECT *, epoch_us(event_ts) AS t,
           max(epoch_us(event_ts)) OVER (PARTITION BY topic, partition_id ORDER BY log_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
    FROM r
)
SELECT topic, partition_id, count(*) AS n_records,
       count(*) FILTER (WHERE t < st) AS n_behind,
       count(*) FILTER (WHERE t - (t % 600000000) + 600000000 <= st) AS n_late_10m,
       coalesce(max(floor((st - t) / 1000)) FILTER (WHERE st > t), 0)::BIGINT AS max_behind_ms
FROM s GROUP BY 1, 2
