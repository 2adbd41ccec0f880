-- Current filter config per source table key: the last row in arrival order wins; a null config deletes the key.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY config_db, config_schema, config_table
        ORDER BY ingest_ts DESC, partition_id DESC, log_offset DESC) AS rn
    FROM filter_configs
)
SELECT config_db, config_schema, config_table,
       config.table_name AS table_name, config.seq_name AS seq_name, config.id_column AS id_column,
       config.min_id AS min_id, config.max_id AS max_id, ingest_ts
FROM ranked
WHERE rn = 1 AND config IS NOT NULL
