-- Per-topic counts, event-time range and largest append lag.
SELECT topic, count(*) AS n_records,
       count(*) FILTER (WHERE record_key IS NULL) AS n_null_key,
       count(*) FILTER (WHERE record_value IS NULL) AS n_tombstone,
       count(*) FILTER (WHERE len(headers) = 0) AS n_no_headers,
       min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts,
       max(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000))::BIGINT AS max_lag_ms
FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes) GROUP BY topic
