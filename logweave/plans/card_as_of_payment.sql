-- Each payment with the latest card record of its card that arrived before it
-- (cards first on equal ingest time).
WITH p AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM card_transactions),
c AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM credit_cards),
m AS (
    SELECT p.partition_id, p.log_offset, p.transaction_id, p.card_id, c.owner, c.code,
           c.partition_id AS card_partition_id, c.log_offset AS card_log_offset,
           row_number() OVER (PARTITION BY p.partition_id, p.log_offset
                              ORDER BY c.ingest_ts DESC, c.partition_id DESC, c.log_offset DESC) AS rn
    FROM p JOIN c ON p.card_id = c.card_id AND c.ingest_ts <= p.ingest_ts
)
SELECT partition_id, log_offset, transaction_id, card_id, owner, code, card_partition_id, card_log_offset
FROM m WHERE rn = 1
