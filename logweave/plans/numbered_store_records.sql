-- Store records on one topic, numbered from 0 per partition in source order.
SELECT 'stores.out' AS topic, partition_id,
       row_number() OVER (PARTITION BY partition_id ORDER BY log_offset) - 1 AS out_offset,
       record_key, store_id, name, event_ts
FROM (SELECT DISTINCT ON (partition_id, log_offset) * FROM store_updates)
