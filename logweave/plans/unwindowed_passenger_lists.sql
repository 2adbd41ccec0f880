-- Windowed passenger lists keyed by flight and last member time.
WITH p AS (
    SELECT DISTINCT ON (partition_id, log_offset) * FROM passengers
    WHERE flight_id IS NOT NULL AND flight_date IS NOT NULL
)
SELECT flight_id, flight_date, max(event_ts) AS last_ts,
       list(passenger_id ORDER BY ingest_ts, partition_id, log_offset) AS passenger_ids
FROM p GROUP BY flight_id, flight_date, time_bucket(INTERVAL 10 MINUTE, event_ts)
