-- Payments through the consumer's reader schema.
SELECT DISTINCT ON (partition_id, log_offset) partition_id, log_offset, store_id, transaction_id, card_id,
       'unknown' AS channel
FROM card_transactions
