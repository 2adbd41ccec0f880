-- Payments without complete enrichment within the window, with the last names known of their card and store.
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
sa AS (SELECT s.*, b.transaction_id AS tx FROM s ASOF JOIN by_store b ON s.store_id = b.store_id AND s.ingest_ts >= b.ingest_ts),
finished AS (
    SELECT p.transaction_id
    FROM p
    JOIN ca ON ca.tx = p.transaction_id AND abs(epoch_us(ca.event_ts) - epoch_us(p.event_ts)) <= 5000000
    JOIN sa ON sa.tx = p.transaction_id
     AND abs(epoch_us(sa.event_ts) - greatest(epoch_us(p.event_ts), epoch_us(ca.event_ts))) <= 5000000
    WHERE coalesce(ca.owner, '') <> '' AND coalesce(sa.name, '') <> ''
),
last_payment AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, card_id, store_id FROM p
    ORDER BY transaction_id, ingest_ts DESC, partition_id DESC, log_offset DESC
),
owners AS (SELECT DISTINCT ON (card_id) card_id, owner FROM c WHERE owner <> '' ORDER BY card_id, ingest_ts DESC, partition_id DESC, log_offset DESC),
names AS (SELECT DISTINCT ON (store_id) store_id, name FROM s WHERE name <> '' ORDER BY store_id, ingest_ts DESC, partition_id DESC, log_offset DESC)
SELECT l.transaction_id, l.card_id, l.store_id, o.owner AS card_owner, n.name AS store_name
FROM last_payment l LEFT JOIN owners o USING (card_id) LEFT JOIN names n USING (store_id)
WHERE l.transaction_id NOT IN (SELECT transaction_id FROM finished)
