-- Passenger ids per flight and 10-minute window, without records that came after their window had closed.
-- DuckDB dialect; tables are views named after the topic tables.
WITH p AS (
    SELECT DISTINCT ON (partition_id, log_offset) * FROM passengers WHERE flight_id IS NOT NULL
),
clocked AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
           max(event_ts) OVER (PARTITION BY partition_id ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM p
)
SELECT flight_id, flight_date, window_start, list(passenger_id ORDER BY ingest_ts, partition_id, log_offset) AS passenger_ids, count(*) AS n_records
FROM clocked
WHERE stream_time IS NULL OR window_start + INTERVAL 10 MINUTE > stream_time
GROUP BY flight_id, flight_date, window_start
