-- Per source transaction (last __tx_id header), how the shard filter treated its changes.
-- The verdicts are those of the shard filter (see kept_cdc_changes.sql); DuckDB dialect.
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
           decode(list_filter(headers, lambda h: h.key = '__tx_id')[-1].value) AS h_tx,
           decode(list_filter(headers, lambda h: h.key = '__source_table')[-1].value) AS any_table,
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
joined AS (
    SELECT k.*, c.config, c.cfg_ts
    FROM keyed k ASOF LEFT JOIN cfg c
      ON k.h_db = c.config_db AND k.h_schema = c.config_schema AND k.h_table = c.config_table
     AND k.ingest_ts >= c.cfg_ts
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
)
SELECT h_tx AS tx_id,
       count(*) AS n_records,
       count(DISTINCT any_table) AS n_tables,
       count(*) FILTER (WHERE status = 'keep') AS n_kept,
       count(*) FILTER (WHERE status = 'drop') AS n_dropped,
       count(*) FILTER (WHERE status = 'quarantine') AS n_quarantined,
       count(*) FILTER (WHERE status = 'keep') > 0 AND count(*) FILTER (WHERE status = 'keep') < count(*) AS is_split
FROM decided
WHERE h_tx IS NOT NULL
GROUP BY h_tx
