-- All records of production CDC topics, each log position once.
SELECT DISTINCT ON (topic, partition_id, log_offset) topic, partition_id, log_offset, record_key, record_value, event_ts
FROM cdc_changes WHERE regexp_full_match(topic, 'cdc\.prod\..*')
