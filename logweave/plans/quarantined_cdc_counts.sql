-- CDC records the shard filter quarantines, by topic and first failing check.
WITH recs AS (
    SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes
    WHERE regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)')
),
keyed AS (
    SELECT topic, record_value, ingest_ts,
           decode(list_filter(headers, lambda h: h.key = '__source_db')[-1].value) AS h_db,
           decode(list_filter(headers, lambda h: h.key = '__source_schema')[-1].value) AS h_schema,
           decode(list_filter(headers, lambda h: h.key = '__source_table')[-1].value) AS h_table,
           coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value) END = 'OBJECT', false) AS is_object
    FROM recs
),
cfg AS (
    SELECT DISTINCT ON (config_db, config_schema, config_table, ingest_ts)
           config_db, config_schema, config_table, ingest_ts AS cfg_ts, config
    FROM filter_configs
    ORDER BY config_db, config_schema, config_table, ingest_ts, partition_id DESC, log_offset DESC
),
j AS (
    SELECT k.*, c.config,
           CASE WHEN k.is_object AND c.config.id_column IS NOT NULL
                THEN json_extract(k.record_value, '$."' || c.config.id_column || '"') END AS idj
    FROM keyed k ASOF LEFT JOIN cfg c
      ON k.h_db = c.config_db AND k.h_schema = c.config_schema AND k.h_table = c.config_table AND k.ingest_ts >= c.cfg_ts
),
r AS (
    SELECT topic,
        CASE
            WHEN record_value IS NULL THEN NULL
            WHEN NOT is_object THEN 'bad_payload'
            WHEN h_db IS NULL OR h_schema IS NULL OR h_table IS NULL THEN 'missing_header'
            WHEN config IS NULL THEN NULL
            WHEN config.id_column IS NULL OR config.min_id IS NULL THEN NULL
            WHEN NOT (regexp_full_match(config.min_id, '[+-]?[0-9]+') AND try_cast(config.min_id AS BIGINT) IS NOT NULL) THEN 'bad_min'
            WHEN config.max_id IS NULL THEN NULL
            WHEN NOT (regexp_full_match(config.max_id, '[+-]?[0-9]+') AND try_cast(config.max_id AS BIGINT) IS NOT NULL) THEN 'bad_max'
            WHEN idj IS NULL THEN 'missing_id_field'
            WHEN json_type(idj) = 'NULL' THEN NULL
            WHEN NOT (regexp_full_match(json_extract_string(idj, '$'), '[+-]?[0-9]+')
                      AND try_cast(json_extract_string(idj, '$') AS BIGINT) IS NOT NULL) THEN 'bad_id'
        END AS reason
    FROM j
)
SELECT topic, reason, count(*) AS n_records FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
