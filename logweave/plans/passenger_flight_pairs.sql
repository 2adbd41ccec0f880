-- Passenger and flight records of one flight within one hour of record time.
WITH p AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM passengers),
f AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM flights)
SELECT p.partition_id AS p_partition_id, p.log_offset AS p_log_offset,
       f.partition_id AS f_partition_id, f.log_offset AS f_log_offset, p.flight_id, p.passenger_id
FROM p JOIN f ON p.flight_id = f.flight_id AND p.flight_date = f.flight_date
 AND abs(epoch_us(p.event_ts) - epoch_us(f.event_ts)) <= 3600000000
