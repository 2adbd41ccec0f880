-- Records that turn the copy held by the shard filter's consumer into the one due under the final config.
-- DuckDB dialect; tables are views named after the topic tables.
WITH recs AS (
    SELECT DISTINCT ON (topic, partition_id, log_offset) *
    FROM cdc_changes
    WHERE regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)')
),
keyed AS (
    SELECT topic, partition_id, log_offset, record_key, record_value, ingest_ts,
           decode(list_filter(headers, lambda h: h.key = '__source_db')[-1].value) AS h_db,
           decode(list_filter(headers, lambda h: h.key = '__source_schema')[-1].value) AS h_schema,
           decode(list_filter(headers, lambda h: h.key = '__source_table')[-1].value) AS h_table,
           coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value) END = 'OBJECT', false)
               AS is_object
    FROM recs
),
cfg AS (
    SELECT DISTINCT ON (config_db, config_schema, config_table, ingest_ts)
           config_db, config_schema, config_table, ingest_ts AS cfg_ts, config
    FROM filter_configs
    ORDER BY config_db, config_schema, config_table, ingest_ts, partition_id DESC, log_offset DESC
),
last_cfg AS (
    SELECT DISTINCT ON (config_db, config_schema, config_table) config_db, config_schema, config_table, config
    FROM cfg ORDER BY config_db, config_schema, config_table, cfg_ts DESC
),
joined AS (
    SELECT true AS as_sent, k.*, c.config
    FROM keyed k ASOF LEFT JOIN cfg c
      ON k.h_db = c.config_db AND k.h_schema = c.config_schema AND k.h_table = c.config_table
     AND k.ingest_ts >= c.cfg_ts
    UNION ALL
    SELECT false, k.*, c.config
    FROM keyed k LEFT JOIN last_cfg c ON k.h_db = c.config_db AND k.h_schema = c.config_schema AND k.h_table = c.config_table
),
probed AS (
    SELECT *,
        config.id_column AS idc, config.min_id AS mn, config.max_id AS mx,
        CASE WHEN is_object AND config.id_column IS NOT NULL
             THEN json_extract(record_value, '$."' || config.id_column || '"') END AS idj,
        CASE WHEN is_object THEN lower(json_extract_string(record_value, '$.__op')) = 'd' ELSE false END AS del
    FROM joined
),
decided AS (
    SELECT *,
        CASE
            WHEN record_value IS NULL THEN 'drop'
            WHEN NOT is_object THEN 'quarantine'
            WHEN h_db IS NULL OR h_schema IS NULL OR h_table IS NULL THEN 'quarantine'
            WHEN config IS NULL THEN 'drop'
            WHEN idc IS NULL THEN 'keep'
            WHEN mn IS NULL THEN 'keep'
            WHEN NOT (regexp_full_match(mn, '[+-]?[0-9]+') AND try_cast(mn AS BIGINT) IS NOT NULL) THEN 'quarantine'
            WHEN mx IS NULL THEN 'keep'
            WHEN NOT (regexp_full_match(mx, '[+-]?[0-9]+') AND try_cast(mx AS BIGINT) IS NOT NULL) THEN 'quarantine'
            WHEN idj IS NULL THEN 'quarantine'
            WHEN json_type(idj) = 'NULL' THEN 'keep'
            WHEN NOT (regexp_full_match(json_extract_string(idj, '$'), '[+-]?[0-9]+')
                      AND try_cast(json_extract_string(idj, '$') AS BIGINT) IS NOT NULL) THEN 'quarantine'
            WHEN del THEN 'keep'
            WHEN try_cast(json_extract_string(idj, '$') AS BIGINT)
                 BETWEEN try_cast(mn AS BIGINT) AND try_cast(mx AS BIGINT) THEN 'keep'
            ELSE 'drop'
        END AS status
    FROM probed
),
sent AS (
    SELECT DISTINCT ON (topic, record_key) topic, record_key, CASE WHEN del IS NOT TRUE THEN record_value END AS held
    FROM decided WHERE as_sent AND status = 'keep' AND record_key IS NOT NULL
    ORDER BY topic, record_key, ingest_ts DESC, partition_id DESC, log_offset DESC
),
final AS (
    SELECT DISTINCT ON (topic, record_key) topic, record_key, status, CASE WHEN status = 'keep' AND del IS NOT TRUE THEN record_value END AS due
    FROM decided WHERE NOT as_sent AND record_key IS NOT NULL
    ORDER BY topic, record_key, ingest_ts DESC, partition_id DESC, log_offset DESC
)
SELECT topic, record_key, regexp_replace(topic, '^cdc\.(\w+)\.sqlserver\.\w+\.(.*)$', '\1.\2') AS out_topic,
       CASE WHEN due IS NULL THEN 'remove' ELSE 'upsert' END AS action, due AS record_value
FROM final LEFT JOIN sent USING (topic, record_key)
WHERE status <> 'quarantine' AND held IS DISTINCT FROM due
