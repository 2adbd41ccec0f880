-- Fields of source rows that a change log record alters, with their text before and after.
WITH r AS (
    SELECT *, coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value) END = 'OBJECT', false) AS is_object
    FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes)
    WHERE regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)') AND record_key IS NOT NULL
),
f AS (
    SELECT *, CASE WHEN NOT is_object OR coalesce(lower(record_value ->> '__op') = 'd', false) THEN '{}' ELSE record_value END AS fields
    FROM r WHERE is_object OR record_value IS NULL
),
b AS (
    SELECT *, coalesce(lag(fields) OVER (PARTITION BY topic, record_key ORDER BY ingest_ts, partition_id, log_offset), '{}') AS before
    FROM f
),
n AS (SELECT *, unnest(list_distinct(json_keys(before) || json_keys(fields))) AS field FROM b)
SELECT topic, partition_id, log_offset, record_key, field, before ->> field AS old_value, fields ->> field AS new_value, event_ts AS changed_at
FROM n WHERE NOT starts_with(field, '__') AND (before ->> field) IS DISTINCT FROM (fields ->> field)
