-- Matches to the target topic and unmatched requests to the dead-letter topic.
WITH q AS (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM requests WHERE record_key IS NOT NULL AND payload IS NOT NULL),
r AS (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM replies WHERE record_key IS NOT NULL AND payload IS NOT NULL),
m AS (
    SELECT q.partition_id AS req_partition_id, q.log_offset AS req_log_offset,
           r.partition_id AS reply_partition_id, r.log_offset AS reply_log_offset,
           q.payload AS qp, r.payload AS rp, q.event_ts AS qt, r.event_ts AS rt
    FROM q LEFT JOIN r ON q.record_key = r.record_key AND abs(epoch_us(r.event_ts) - epoch_us(q.event_ts)) <= 5000000
)
SELECT req_partition_id, req_log_offset, reply_partition_id, reply_log_offset,
       CASE WHEN rt IS NULL THEN 'joined.dlq' ELSE 'joined' END AS out_topic,
       CASE WHEN rt IS NULL THEN 'FAILED' ELSE 'SUCCEED' END AS status,
       0 AS retries,
       CASE WHEN rt IS NULL THEN 'this.value=' || qp || ' - not found'
            ELSE 'this.value=' || qp || ' other.value=' || rp END AS payload,
       CASE WHEN rt IS NULL THEN qt ELSE greatest(qt, rt) END AS event_ts
FROM m
