-- Passenger windows closed by the end of input, with all their records.
WITH p AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM passengers),
w AS (
    SELECT flight_id, flight_date, time_bucket(INTERVAL 10 MINUTE, event_ts) AS window_start,
           count(*) AS n_records, max(event_ts) AS last_ts
    FROM p WHERE flight_id IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * FROM w WHERE window_start + INTERVAL 10 MINUTE <= (SELECT max(event_ts) FROM passengers)
