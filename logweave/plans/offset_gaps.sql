-- Offset range, distinct positions and missing offsets per topic partition.
SELECT topic, partition_id, min(log_offset) AS min_offset, max(log_offset) AS max_offset,
       count(DISTINCT log_offset) AS n_positions,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS n_missing
FROM cdc_changes GROUP BY 1, 2
