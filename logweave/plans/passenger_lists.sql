-- Passenger ids per flight in arrival order, repeats kept.
SELECT flight_id, flight_date,
       list(passenger_id ORDER BY ingest_ts, partition_id, log_offset) AS passenger_ids,
       count(*) AS n_records
FROM (SELECT DISTINCT ON (partition_id, log_offset) * FROM passengers) p
WHERE flight_id IS NOT NULL AND flight_date IS NOT NULL
GROUP BY flight_id, flight_date
