-- CDC data records with their renamed topic, payloads untouched.
SELECT DISTINCT ON (topic, partition_id, log_offset) topic, partition_id, log_offset,
       regexp_replace(topic, '^cdc\.(\w+)\.sqlserver\.\w+\.(.*)$', '\1.\2') AS out_topic,
       record_key, record_value, headers, event_ts
FROM cdc_changes WHERE regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)')
