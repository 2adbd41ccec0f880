-- Each payment with the first branch whose condition holds.
SELECT DISTINCT ON (partition_id, log_offset) partition_id, log_offset, transaction_id,
       CASE WHEN user_id IS NULL OR user_id = '' THEN 'tx.anonymous'
            WHEN store_id = 1 THEN 'tx.hot_store' ELSE 'tx.main' END AS branch_topic
FROM card_transactions
