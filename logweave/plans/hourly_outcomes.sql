-- Join outcomes per hour and status, with distinct requests involved.
WITH q AS (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM requests WHERE record_key IS NOT NULL AND payload IS NOT NULL),
r AS (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM replies WHERE record_key IS NOT NULL AND payload IS NOT NULL),
m AS (
    SELECT q.partition_id AS qp, q.log_offset AS qo,
           CASE WHEN r.event_ts IS NULL THEN 'FAILED' ELSE 'SUCCEED' END AS status,
           CASE WHEN r.event_ts IS NULL THEN q.event_ts ELSE greatest(q.event_ts, r.event_ts) END AS ts
    FROM q LEFT JOIN r ON q.record_key = r.record_key AND abs(epoch_us(r.event_ts) - epoch_us(q.event_ts)) <= 5000000
)
SELECT date_trunc('hour', ts) AS hour, status, count(*) AS n_rows, count(DISTINCT (qp, qo)) AS n_requests
FROM m GROUP BY 1, 2
