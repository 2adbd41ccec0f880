-- Each request payload in a status envelope with default status and retries.
SELECT DISTINCT ON (topic, partition_id, log_offset) topic, partition_id, log_offset, record_key,
       {'payload': payload, 'status': 'UNDEFINED', 'retries': 0} AS envelope
FROM requests
