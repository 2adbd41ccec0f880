-- Current row state per CDC topic and key: the latest change, unless it is a delete or tombstone.
WITH r AS (
    SELECT DISTINCT ON (topic, record_key) topic, record_key, record_value, event_ts, ingest_ts
    FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes)
    WHERE regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)') AND record_key IS NOT NULL
    ORDER BY topic, record_key, ingest_ts DESC, partition_id DESC, log_offset DESC
)
SELECT * FROM r
WHERE record_value IS NOT NULL
  AND NOT coalesce(CASE WHEN coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value) END = 'OBJECT', false)
                        THEN lower(json_extract_string(record_value, '$.__op')) = 'd' END, false)
