-- Passenger ids per flight and 10-minute window in arrival order, with the last member time.
WITH p AS (
    SELECT DISTINCT ON (partition_id, log_offset) *,
           epoch_us(event_ts) - (epoch_us(event_ts) % 600000000) AS ws
    FROM passengers WHERE flight_id IS NOT NULL AND flight_date IS NOT NULL
)
SELECT flight_id, flight_date, make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end,
       list(passenger_id ORDER BY ingest_ts, partition_id, log_offset) AS passenger_ids, max(event_ts) AS last_ts
FROM p GROUP BY flight_id, flight_date, ws
