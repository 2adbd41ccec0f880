-- Range decision of each usable CDC record under the final config table.
WITH recs AS (
    SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes
    WHERE regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)') AND record_value IS NOT NULL
),
k AS (
    SELECT topic, partition_id, log_offset, record_value,
           decode(list_filter(headers, lambda h: h.key = '__source_db')[-1].value) AS h_db,
           decode(list_filter(headers, lambda h: h.key = '__source_schema')[-1].value) AS h_schema,
           decode(list_filter(headers, lambda h: h.key = '__source_table')[-1].value) AS h_table
    FROM recs
    WHERE coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value) END = 'OBJECT', false)
),
t AS (
    SELECT * FROM (
        SELECT DISTINCT ON (config_db, config_schema, config_table) * FROM filter_configs
        ORDER BY config_db, config_schema, config_table, ingest_ts DESC, partition_id DESC, log_offset DESC
    ) WHERE config IS NOT NULL
),
j AS (
    SELECT k.*, t.config.id_column AS idc, t.config.min_id AS mn, t.config.max_id AS mx,
           CASE WHEN t.config.id_column IS NOT NULL
                THEN json_extract(k.record_value, '$."' || t.config.id_column || '"') END AS idj,
           lower(json_extract_string(k.record_value, '$.__op')) = 'd' AS del
    FROM k JOIN t ON k.h_db = t.config_db AND k.h_schema = t.config_schema AND k.h_table = t.config_table
)
SELECT topic, partition_id, log_offset,
    CASE
        WHEN idc IS NULL THEN 'keep_null'
        WHEN mn IS NULL THEN 'keep_null'
        WHEN NOT (regexp_full_match(mn, '[+-]?[0-9]+') AND try_cast(mn AS BIGINT) IS NOT NULL) THEN 'error'
        WHEN mx IS NULL THEN 'keep_null'
        WHEN NOT (regexp_full_match(mx, '[+-]?[0-9]+') AND try_cast(mx AS BIGINT) IS NOT NULL) THEN 'error'
        WHEN idj IS NULL THEN 'error'
        WHEN json_type(idj) = 'NULL' THEN 'keep_null'
        WHEN NOT (regexp_full_match(json_extract_string(idj, '$'), '[+-]?[0-9]+')
                  AND try_cast(json_extract_string(idj, '$') AS BIGINT) IS NOT NULL) THEN 'error'
        WHEN coalesce(del, false) THEN 'keep_delete'
        WHEN try_cast(json_extract_string(idj, '$') AS BIGINT) BETWEEN try_cast(mn AS BIGINT) AND try_cast(mx AS BIGINT) THEN 'keep_range'
        ELSE 'drop'
    END AS decision
FROM j
