-- Per topic partition and hour of append: records, pending ones, and percentiles of the wait until the job had processed them.
-- DuckDB dialect; tables are views named after the topic tables.
WITH recs AS (
    SELECT DISTINCT topic, partition_id, log_offset, ingest_ts FROM cdc_changes
),
lags AS (
    SELECT r.topic, r.partition_id, r.log_offset, r.ingest_ts,
           CAST(floor((min(epoch_us(p.event_ts)) - epoch_us(r.ingest_ts)) / 1000) AS BIGINT) AS lag
    FROM recs r LEFT JOIN job_progress p
      ON p.source_topic = r.topic AND p.source_partition = r.partition_id AND p.next_offset > r.log_offset
    GROUP BY r.topic, r.partition_id, r.log_offset, r.ingest_ts
),
grouped AS (
    SELECT topic, partition_id, date_trunc('hour', ingest_ts) AS hour, count(*) AS n_records, count(lag) AS n_done,
           list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS waits
    FROM lags
    GROUP BY ALL
)
SELECT topic, partition_id, hour, n_records, n_records - n_done AS n_pending,
       waits[(50 * n_done + 99) // 100] AS p50_lag_ms, waits[(95 * n_done + 99) // 100] AS p95_lag_ms, waits[n_done] AS max_lag_ms
FROM grouped
