-- Flight records with every closed 10-minute passenger window of their flight within one hour.
WITH p AS (
    SELECT DISTINCT ON (partition_id, log_offset) * FROM passengers
    WHERE flight_id IS NOT NULL AND flight_date IS NOT NULL
),
s AS (
    SELECT *, max(epoch_us(event_ts)) OVER (ORDER BY ingest_ts, partition_id, log_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st,
           epoch_us(event_ts) - (epoch_us(event_ts) % 600000000) AS ws
    FROM p
),
w AS (
    SELECT flight_id, flight_date, ws, max(event_ts) AS last_ts,
           list(passenger_id ORDER BY ingest_ts, partition_id, log_offset) AS ids
    FROM s WHERE st IS NULL OR ws + 600000000 > st
    GROUP BY flight_id, flight_date, ws
),
f AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM flights)
SELECT f.partition_id, f.log_offset, f.flight_id, f.flight_date, make_timestamp(w.ws) AS window_start,
       w.last_ts, w.ids AS passenger_ids
FROM f JOIN w ON f.flight_id = w.flight_id AND f.flight_date = w.flight_date
 AND abs(epoch_us(f.event_ts) - epoch_us(w.last_ts)) <= 3600000000
