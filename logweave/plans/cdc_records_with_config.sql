-- CDC records with all source headers joined to the final config table.
WITH recs AS (
    SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes
    WHERE regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)') AND record_value IS NOT NULL
),
k AS (
    SELECT topic, partition_id, log_offset, record_key,
           decode(list_filter(headers, lambda h: h.key = '__source_db')[-1].value) AS h_db,
           decode(list_filter(headers, lambda h: h.key = '__source_schema')[-1].value) AS h_schema,
           decode(list_filter(headers, lambda h: h.key = '__source_table')[-1].value) AS h_table
    FROM recs
),
t AS (
    SELECT * FROM (
        SELECT DISTINCT ON (config_db, config_schema, config_table) * FROM filter_configs
        ORDER BY config_db, config_schema, config_table, ingest_ts DESC, partition_id DESC, log_offset DESC
    ) WHERE config IS NOT NULL
)
SELECT k.topic, k.partition_id, k.log_offset, k.record_key,
       t.config.id_column AS id_column, t.config.min_id AS min_id, t.config.max_id AS max_id
FROM k JOIN t ON k.h_db = t.config_db AND k.h_schema = t.config_schema AND k.h_table = t.config_table
