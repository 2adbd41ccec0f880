-- Payments reshaped to the enriched shape with empty owner and store name.
SELECT DISTINCT ON (partition_id, log_offset) partition_id, log_offset, record_key,
       {'transaction_id': transaction_id, 'card_owner': '', 'store_name': ''} AS value
FROM card_transactions
