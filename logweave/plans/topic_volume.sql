-- Records, distinct keys and tombstones per topic and 10-minute window of append time.
SELECT topic, time_bucket(INTERVAL 10 MINUTE, ingest_ts) AS window_start, count(*) AS n_records,
       count(DISTINCT record_key) AS n_keys, count(*) FILTER (WHERE record_value IS NULL) AS n_tombstones
FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM cdc_changes) GROUP BY 1, 2
