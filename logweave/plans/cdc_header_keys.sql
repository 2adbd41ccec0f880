-- Lookup key of every CDC record from its last source headers.
WITH recs AS (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes),
k AS (
    SELECT topic, partition_id, log_offset, record_key,
           CASE WHEN record_value IS NOT NULL THEN decode(list_filter(headers, lambda h: h.key = '__source_db')[-1].value) END AS lookup_db,
           CASE WHEN record_value IS NOT NULL THEN decode(list_filter(headers, lambda h: h.key = '__source_schema')[-1].value) END AS lookup_schema,
           CASE WHEN record_value IS NOT NULL THEN decode(list_filter(headers, lambda h: h.key = '__source_table')[-1].value) END AS lookup_table
    FROM recs
)
SELECT *, lookup_db IS NOT NULL AND lookup_schema IS NOT NULL AND lookup_table IS NOT NULL AS complete FROM k
