-- At each hourly tick of partition stream time, the latest record of every store seen so far.
WITH s0 AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM store_updates),
s AS (
    SELECT *, max(epoch_us(event_ts)) OVER (PARTITION BY partition_id ORDER BY log_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_st
    FROM s0
),
f AS (
    SELECT *, greatest(prev_st, epoch_us(event_ts)) AS st,
           prev_st IS NULL OR floor(greatest(prev_st, epoch_us(event_ts)) / 3600000000) > floor(prev_st / 3600000000) AS fires
    FROM s
),
ticks AS (SELECT partition_id, log_offset AS tick_offset, st FROM f WHERE fires)
SELECT t.partition_id, make_timestamp(t.st) AS emit_ts, r.store_id, r.log_offset AS src_log_offset, r.name
FROM ticks t
JOIN LATERAL (
    SELECT DISTINCT ON (store_id) store_id, log_offset, name FROM s0
    WHERE s0.partition_id = t.partition_id AND s0.log_offset <= t.tick_offset
    ORDER BY store_id, log_offset DESC
) r ON true
