-- Whether each CDC record is a delete.
SELECT topic, partition_id, log_offset,
       coalesce(CASE WHEN coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value) END = 'OBJECT', false)
                     THEN lower(json_extract_string(record_value, '$.__op')) = 'd' END, false) AS is_delete
FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes)
