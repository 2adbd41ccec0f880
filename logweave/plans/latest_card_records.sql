-- The latest card record per card id in arrival order.
SELECT DISTINCT ON (card_id) card_id, owner, code, token, partition_id, log_offset
FROM credit_cards ORDER BY card_id, ingest_ts DESC, partition_id DESC, log_offset DESC
