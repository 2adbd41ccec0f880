-- After each passenger record, the passenger ids of its flight so far.
WITH p AS (
    SELECT DISTINCT ON (partition_id, log_offset) * FROM passengers
    WHERE flight_id IS NOT NULL AND flight_date IS NOT NULL
)
SELECT partition_id, log_offset, flight_id, flight_date,
       list(passenger_id) OVER w AS list_so_far, count(*) OVER w AS list_len
FROM p
WINDOW w AS (PARTITION BY flight_id, flight_date ORDER BY ingest_ts, partition_id, log_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
