-- The filter config table as it stood at its last append.
SELECT config_db, config_schema, config_table, config.table_name, config.seq_name, config.id_column,
       config.min_id, config.max_id, ingest_ts AS version_ts
FROM (
    SELECT DISTINCT ON (config_db, config_schema, config_table) * FROM filter_configs
    ORDER BY config_db, config_schema, config_table, ingest_ts DESC, partition_id DESC, log_offset DESC
) WHERE config IS NOT NULL
