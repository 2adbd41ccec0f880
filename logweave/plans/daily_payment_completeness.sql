-- Per day: payments, payments with a card match within 5 s, completely enriched payments.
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
flags AS (
    SELECT p.partition_id, p.log_offset, p.event_ts,
        EXISTS (SELECT 1 FROM ca WHERE ca.tx = p.transaction_id
                AND abs(epoch_us(ca.event_ts) - epoch_us(p.event_ts)) <= 5000000) AS has_card,
        EXISTS (SELECT 1 FROM ca JOIN sa ON sa.tx = ca.tx
                WHERE ca.tx = p.transaction_id AND abs(epoch_us(ca.event_ts) - epoch_us(p.event_ts)) <= 5000000
                  AND abs(epoch_us(sa.event_ts) - greatest(epoch_us(p.event_ts), epoch_us(ca.event_ts))) <= 5000000
                  AND coalesce(ca.owner, '') <> '' AND coalesce(sa.name, '') <> '') AS complete
    FROM p
)
SELECT CAST(event_ts AS DATE) AS day, count(*) AS n_payments,
       count(*) FILTER (WHERE has_card) AS n_has_card, count(*) FILTER (WHERE complete) AS n_complete
FROM flags GROUP BY 1
