-- Each topic name rewritten by $2.$1.$3 when the pattern matches the whole name.
SELECT topic,
       CASE WHEN regexp_full_match(topic, 'cdc\.(\w+)\.sqlserver\.(\w+)\.(.*)')
            THEN regexp_replace(topic, '^cdc\.(\w+)\.sqlserver\.(\w+)\.(.*)$', '\2.\1.\3') ELSE topic END AS new_topic
FROM (SELECT DISTINCT topic FROM cdc_changes)
