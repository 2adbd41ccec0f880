-- Eight id ranges of near-equal change volume for each source table with a configured id column.
-- DuckDB dialect; tables are views named after the topic tables.
WITH cfg AS (
    SELECT DISTINCT ON (config_db, config_schema, config_table) config_db, config_schema, config_table, config
    FROM filter_configs
    ORDER BY config_db, config_schema, config_table, ingest_ts DESC, partition_id DESC, log_offset DESC
),
recs AS (
    SELECT DISTINCT ON (topic, partition_id, log_offset) record_value,
           decode(list_filter(headers, lambda h: h.key = '__source_db')[-1].value) AS h_db,
           decode(list_filter(headers, lambda h: h.key = '__source_schema')[-1].value) AS h_schema,
           decode(list_filter(headers, lambda h: h.key = '__source_table')[-1].value) AS h_table
    FROM cdc_changes
    WHERE regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)')
),
probed AS (
    SELECT config_db, config_schema, config_table, config.id_column AS id_column,
           CASE WHEN json_valid(record_value) AND json_type(record_value) = 'OBJECT'
                THEN json_extract(record_value, '$."' || config.id_column || '"') END AS idj
    FROM recs JOIN cfg ON h_db = config_db AND h_schema = config_schema AND h_table = config_table
    WHERE config.id_column IS NOT NULL
),
ids AS (
    SELECT * EXCLUDE idj, try_cast(json_extract_string(idj, '$') AS BIGINT) AS id
    FROM probed
    WHERE regexp_full_match(json_extract_string(idj, '$'), '[+-]?[0-9]+') AND try_cast(json_extract_string(idj, '$') AS BIGINT) IS NOT NULL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY config_db, config_schema, config_table ORDER BY id) - 1 AS n_before,
           count(*) OVER (PARTITION BY config_db, config_schema, config_table) AS n_total
    FROM ids
),
plan AS (
    SELECT config_db, config_schema, config_table, id_column, CAST(8 * n_before // n_total AS INTEGER) AS shard,
           min(id) AS first_id, count(*) AS n_records, count(DISTINCT id) AS n_ids
    FROM ranked GROUP BY ALL
)
SELECT config_db, config_schema, config_table, shard, id_column,
       CASE WHEN lag(shard) OVER w IS NULL THEN -9223372036854775808 ELSE first_id END AS min_id,
       CASE WHEN lead(shard) OVER w IS NULL THEN 9223372036854775807 ELSE lead(first_id) OVER w - 1 END AS max_id,
       n_records, n_ids
FROM plan
WINDOW w AS (PARTITION BY config_db, config_schema, config_table ORDER BY shard)
