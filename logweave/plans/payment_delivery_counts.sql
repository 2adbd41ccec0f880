-- Per partition: rows, distinct positions, positions read more than once, payments re-sent at new positions.
WITH pos AS (
    SELECT partition_id, log_offset, count(*) AS n, any_value(transaction_id) AS transaction_id
    FROM card_transactions GROUP BY 1, 2
),
tx AS (SELECT transaction_id FROM pos GROUP BY 1 HAVING count(*) > 1)
SELECT partition_id, sum(n)::BIGINT AS n_rows, count(*) AS n_positions,
       count(*) FILTER (WHERE n > 1) AS n_repeated_positions,
       count(DISTINCT transaction_id) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM tx)) AS n_resent
FROM pos GROUP BY 1
