-- Payment line payloads grouped by their PaymentMainID, in arrival order.
WITH r AS (
    SELECT * FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes)
    WHERE coalesce(CASE WHEN json_valid(record_value) THEN json_type(record_value) END = 'OBJECT', false)
),
g AS (
    SELECT *, json_extract_string(record_value, '$.PaymentMainID') AS group_key FROM r
    WHERE json_extract(record_value, '$.PaymentLineID') IS NOT NULL
)
SELECT group_key, list(record_value ORDER BY ingest_ts, topic, partition_id, log_offset) AS payloads, count(*) AS n_payloads
FROM g WHERE group_key IS NOT NULL GROUP BY group_key
