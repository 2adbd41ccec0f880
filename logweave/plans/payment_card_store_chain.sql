-- Payments left-joined to cards within 5 s, then to stores within 5 s of the later of the two times.
WITH p AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM card_transactions),
c AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM credit_cards),
s AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM store_updates),
one AS (
    SELECT p.partition_id AS tx_partition_id, p.log_offset AS tx_log_offset, p.transaction_id, p.store_id,
           c.partition_id AS card_partition_id, c.log_offset AS card_log_offset, c.owner,
           CASE WHEN c.event_ts IS NULL THEN epoch_us(p.event_ts)
                ELSE greatest(epoch_us(p.event_ts), epoch_us(c.event_ts)) END AS t1
    FROM p LEFT JOIN c ON p.card_id = c.card_id
     AND abs(epoch_us(c.event_ts) - epoch_us(p.event_ts)) <= 5000000
)
SELECT tx_partition_id, tx_log_offset, card_partition_id, card_log_offset,
       s.partition_id AS store_partition_id, s.log_offset AS store_log_offset, transaction_id,
       coalesce(owner, '') AS card_owner, coalesce(s.name, '') AS store_name
FROM one LEFT JOIN s ON one.store_id = s.store_id AND abs(epoch_us(s.event_ts) - one.t1) <= 5000000
