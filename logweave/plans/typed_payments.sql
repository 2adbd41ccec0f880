-- Payments under their declared schema, each log position once.
SELECT DISTINCT ON (partition_id, log_offset) partition_id, log_offset, record_key, transaction_id, card_id,
       user_id, purchase_id, store_id, event_ts, ingest_ts
FROM card_transactions
