-- Current boarding list of every flight, from each passenger's last record.
-- DuckDB dialect; tables are views named after the topic tables.
WITH f AS (
    SELECT DISTINCT ON (flight_id, flight_date) flight_id, flight_date, origin, destination
    FROM flights ORDER BY flight_id, flight_date, ingest_ts DESC, partition_id DESC, log_offset DESC
),
p AS (
    SELECT DISTINCT ON (passenger_id) passenger_id, name, sit_code, flight_id, flight_date
    FROM passengers ORDER BY passenger_id, ingest_ts DESC, partition_id DESC, log_offset DESC
)
SELECT f.flight_id, f.flight_date, any_value(f.origin) AS origin, any_value(f.destination) AS destination,
       coalesce(list({'passenger_id': p.passenger_id, 'name': p.name, 'sit_code': p.sit_code} ORDER BY p.passenger_id)
                FILTER (p.passenger_id IS NOT NULL), []) AS passengers
FROM f LEFT JOIN p ON f.flight_id = p.flight_id AND f.flight_date = p.flight_date
GROUP BY f.flight_id, f.flight_date
