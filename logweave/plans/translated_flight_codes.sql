-- Flight codes translated through the final dictionary; unknown codes kept.
WITH d AS (
    SELECT * FROM (
        SELECT DISTINCT ON (dict_key) dict_key, dict_value FROM airport_dictionary
        ORDER BY dict_key, ingest_ts DESC, partition_id DESC, log_offset DESC
    ) WHERE dict_value IS NOT NULL
),
f AS (SELECT DISTINCT ON (partition_id, log_offset) * FROM flights)
SELECT f.partition_id, f.log_offset, f.flight_id, f.flight_date,
       CASE WHEN o.dict_key IS NULL THEN f.origin ELSE o.dict_value END AS origin_name,
       CASE WHEN t.dict_key IS NULL THEN f.destination ELSE t.dict_value END AS destination_name
FROM f LEFT JOIN d o ON f.origin = o.dict_key LEFT JOIN d t ON f.destination = t.dict_key
