-- Record time of each passenger record and its append lag.
SELECT DISTINCT ON (partition_id, log_offset) partition_id, log_offset, event_ts AS event_time,
       floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000)::BIGINT AS lag_ms
FROM passengers
