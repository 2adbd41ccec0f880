-- Payments with card owner and store name from card and store records re-keyed to them
-- on arrival, within 5 s; complete rows only.
WITH p AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM card_transactions),
c AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM credit_cards),
s AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM store_updates),
by_card AS (
    SELECT DISTINCT ON (card_id, ingest_ts) card_id, ingest_ts, transaction_id FROM p
    ORDER BY card_id, ingest_ts, partition_id DESC, log_offset DESC
),
by_store AS (
    SELECT DISTINCT ON (store_id, ingest_ts) store_id, ingest_ts, transaction_id FROM p
    ORDER BY store_id, ingest_ts, partition_id DESC, log_offset DESC
),
ca AS (SELECT c.*, b.transaction_id AS tx FROM c ASOF JOIN by_card b ON c.card_id = b.card_id AND c.ingest_ts >= b.ingest_ts),
sa AS (SELECT s.*, b.transaction_id AS tx FROM s ASOF JOIN by_store b ON s.store_id = b.store_id AND s.ingest_ts >= b.ingest_ts)
SELECT p.partition_id AS tx_partition_id, p.log_offset AS tx_log_offset,
       ca.partition_id AS card_partition_id, ca.log_offset AS card_log_offset,
       sa.partition_id AS store_partition_id, sa.log_offset AS store_log_offset,
       p.transaction_id, ca.owner AS card_owner, sa.name AS store_name
FROM p
JOIN ca ON ca.tx = p.transaction_id AND abs(epoch_us(ca.event_ts) - epoch_us(p.event_ts)) <= 5000000
JOIN sa ON sa.tx = p.transaction_id
 AND abs(epoch_us(sa.event_ts) - greatest(epoch_us(p.event_ts), epoch_us(ca.event_ts))) <= 5000000
WHERE coalesce(ca.owner, '') <> '' AND coalesce(sa.name, '') <> ''
