-- Payments as stored in Avro files: every field of each distinct position.
SELECT DISTINCT ON (partition_id, log_offset) partition_id, log_offset, transaction_id, card_id, user_id,
       purchase_id, store_id, event_ts
FROM card_transactions
