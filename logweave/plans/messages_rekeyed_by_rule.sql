-- Messages re-keyed by the first rule of the extended list, or the no-rule key.
WITH m AS (
    SELECT *, regexp_matches(message, '[\n\r\x{85}\x{2028}\x{2029}]') AS has_break
    FROM (SELECT DISTINCT ON (topic, partition_id, log_offset) * FROM text_messages)
)
SELECT topic, partition_id, log_offset, msg_key AS old_key,
       CASE WHEN message IS NULL THEN 'this-is-no-key'
            WHEN NOT has_break AND regexp_full_match(message, '.*casa.*') THEN '1'
            WHEN NOT has_break AND regexp_full_match(message, '.*kafka.*') THEN '2'
            WHEN regexp_full_match(message, '(?s)(.*[^\pL\p{Nd}_])?pedido([^\pL\p{Nd}_].*)?') THEN '3'
            WHEN NOT has_break AND regexp_full_match(message, '(?i).*kafka.*') THEN '4'
            ELSE 'this-is-no-key' END AS new_key,
       message
FROM m
