-- Latest payment per key of each closed 5-second epoch of partition stream time.
WITH p AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM card_transactions),
s AS (
    SELECT *, max(epoch_us(event_ts)) OVER (PARTITION BY partition_id ORDER BY log_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_st
    FROM p
),
f AS (
    SELECT *, greatest(prev_st, epoch_us(event_ts)) AS st,
           prev_st IS NULL OR floor(greatest(prev_st, epoch_us(event_ts)) / 5000000) > floor(prev_st / 5000000) AS fires
    FROM s
),
e AS (
    SELECT *, coalesce(sum(fires::INT) OVER (PARTITION BY partition_id ORDER BY log_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS epoch
    FROM f
),
ticks AS (SELECT partition_id, epoch, st FROM e WHERE fires),
lastrow AS (
    SELECT DISTINCT ON (partition_id, epoch, record_key) * FROM e
    ORDER BY partition_id, epoch, record_key, log_offset DESC
)
SELECT l.partition_id, make_timestamp(t.st) AS emit_ts, l.record_key, l.log_offset AS src_log_offset,
       l.transaction_id, l.card_id, l.user_id, l.purchase_id, l.store_id
FROM lastrow l JOIN ticks t ON l.partition_id = t.partition_id AND l.epoch = t.epoch
