-- Every CDC record with its destination from the source db and table headers.
WITH r AS (
    SELECT *, decode(list_filter(headers, lambda h: h.key = '__source_db')[-1].value) AS h_db,
              decode(list_filter(headers, lambda h: h.key = '__source_table')[-1].value) AS h_table
    FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes)
)
SELECT topic, partition_id, log_offset,
       CASE WHEN h_db IS NOT NULL AND h_table IS NOT NULL THEN 'tbl.' || h_db || '.' || h_table ELSE 'unrouted' END AS dest_topic,
       record_key, record_value
FROM r
