-- Messages keyed by the first built-in rule matching the whole message.
-- Java's '.' stops at \n, \r, U+0085, U+2028 and U+2029, so those never match.
SELECT topic, partition_id, log_offset,
       CASE WHEN message IS NULL OR regexp_matches(message, '[\n\r\x{85}\x{2028}\x{2029}]') THEN 'this-is-no-key'
            WHEN regexp_full_match(message, '.*casa.*') THEN '1'
            WHEN regexp_full_match(message, '.*kafka.*') THEN '2'
            ELSE 'this-is-no-key' END AS new_key,
       message
FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM text_messages)
