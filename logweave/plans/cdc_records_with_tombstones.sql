-- Every non-null CDC record, and a tombstone after each delete.
WITH r AS (
    SELECT topic, partition_id, log_offset, record_key, record_value,
           coalesce(CASE WHEN coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value) END = 'OBJECT', false)
                         THEN lower(json_extract_string(record_value, '$.__op')) = 'd' END, false) AS del
    FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes)
    WHERE record_value IS NOT NULL
)
SELECT topic, partition_id, log_offset, 0 AS emit_pos, record_key, record_value FROM r
UNION ALL
SELECT topic, partition_id, log_offset, 1 AS emit_pos, record_key, NULL FROM r WHERE del
