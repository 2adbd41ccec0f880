-- Requests left-joined with same-key replies within 5 s.
WITH q AS (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM requests WHERE record_key IS NOT NULL AND payload IS NOT NULL),
r AS (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM replies WHERE record_key IS NOT NULL AND payload IS NOT NULL)
SELECT q.partition_id AS req_partition_id, q.log_offset AS req_log_offset,
       r.partition_id AS reply_partition_id, r.log_offset AS reply_log_offset,
       q.record_key, q.payload AS request_payload, r.payload AS reply_payload,
       CASE WHEN r.event_ts IS NULL THEN q.event_ts ELSE greatest(q.event_ts, r.event_ts) END AS result_ts
FROM q LEFT JOIN r ON q.record_key = r.record_key AND abs(epoch_us(r.event_ts) - epoch_us(q.event_ts)) <= 5000000
