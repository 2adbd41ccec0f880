-- Payments re-keyed by card id, valued by transaction id.
SELECT DISTINCT ON (partition_id, log_offset) partition_id, log_offset, card_id AS new_key,
       transaction_id AS new_value, event_ts
FROM card_transactions
