-- Flight records with the passengers of their flight that arrived before them.
WITH p AS (
    SELECT DISTINCT ON (partition_id, log_offset) * FROM passengers
    WHERE flight_id IS NOT NULL AND flight_date IS NOT NULL
),
f AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM flights)
SELECT f.partition_id, f.log_offset, f.flight_id, f.flight_date, f.origin, f.destination,
       list({'passenger_id': p.passenger_id, 'name': p.name, 'sit_code': p.sit_code,
             'flight_id': p.flight_id, 'flight_date': p.flight_date}
            ORDER BY p.ingest_ts, p.partition_id, p.log_offset) AS passenger_list,
       count(*) AS n_passengers
FROM f JOIN p ON p.flight_id = f.flight_id AND p.flight_date = f.flight_date AND p.ingest_ts <= f.ingest_ts
GROUP BY f.partition_id, f.log_offset, f.flight_id, f.flight_date, f.origin, f.destination
