-- Each change of a source row with its validity range.
SELECT topic, partition_id, log_offset, record_key, ingest_ts AS valid_from,
       lead(ingest_ts) OVER (PARTITION BY topic, record_key ORDER BY ingest_ts, partition_id, log_offset) AS valid_to,
       record_value IS NULL OR coalesce(CASE WHEN coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value) END = 'OBJECT', false)
                                             THEN lower(json_extract_string(record_value, '$.__op')) = 'd' END, false) AS is_delete,
       record_value
FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes)
WHERE regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)') AND record_key IS NOT NULL
