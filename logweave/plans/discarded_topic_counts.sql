-- Distinct records per non-data topic of the change log.
SELECT topic, count(DISTINCT (partition_id, log_offset)) AS n_records
FROM cdc_changes WHERE NOT regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)') GROUP BY topic
