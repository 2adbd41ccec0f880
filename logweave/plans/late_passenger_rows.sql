-- Passenger records late against their partition's stream time (10-minute windows, no grace).
WITH p AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM passengers),
s AS (
    SELECT *, max(epoch_us(event_ts)) OVER (PARTITION BY partition_id ORDER BY log_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st,
           epoch_us(event_ts) - (epoch_us(event_ts) % 600000000) AS ws
    FROM p
)
SELECT partition_id, log_offset, make_timestamp(ws) AS window_start,
       coalesce(ws + 600000000 <= st, false) AS is_late
FROM s
