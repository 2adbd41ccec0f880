-- Each card record with the transaction id of the latest earlier payment on its card
-- (payments first on equal ingest time).
WITH p AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM card_transactions),
c AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM credit_cards),
m AS (
    SELECT c.partition_id, c.log_offset, c.card_id, p.transaction_id, c.owner,
           row_number() OVER (PARTITION BY c.partition_id, c.log_offset
                              ORDER BY p.ingest_ts DESC, p.partition_id DESC, p.log_offset DESC) AS rn
    FROM c JOIN p ON p.card_id = c.card_id AND p.ingest_ts <= c.ingest_ts
)
SELECT partition_id, log_offset, card_id, transaction_id, owner FROM m WHERE rn = 1
