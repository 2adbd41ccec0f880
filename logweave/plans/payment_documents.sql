-- Current payment, line and refund rows of each source and payment id.
WITH r AS (
    SELECT DISTINCT ON (topic, record_key) topic, record_key, record_value
    FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes)
    WHERE regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.\w+\.(.*)') AND record_key IS NOT NULL
    ORDER BY topic, record_key, ingest_ts DESC, partition_id DESC, log_offset DESC
),
o AS (SELECT *, CASE WHEN json_valid(record_value) THEN record_value END AS payload FROM r),
p AS (
    SELECT *, regexp_extract(topic, '(?s)^(.*)\.(payments\.dbo\.PaymentMain|payments\.dbo\.PaymentLine|crm\.dbo\.RefundRequest)$', ['source', 'part']) AS t,
           payload ->> 'PaymentMainID' AS payment_id, {'record_key': record_key, 'record_value': record_value} AS source_row
    FROM o WHERE json_type(payload) = 'OBJECT' AND coalesce(lower(payload ->> '__op') <> 'd', true)
)
SELECT t.source AS source, payment_id,
       coalesce(list(source_row ORDER BY record_key) FILTER (t.part = 'payments.dbo.PaymentMain'), []) AS payments,
       coalesce(list(source_row ORDER BY record_key) FILTER (t.part = 'payments.dbo.PaymentLine'), []) AS lines,
       coalesce(list(source_row ORDER BY record_key) FILTER (t.part = 'crm.dbo.RefundRequest'), []) AS refunds
FROM p WHERE t.part <> '' AND payment_id IS NOT NULL
GROUP BY ALL
