-- Broker messages with key and value as text; each invalid UTF-8 sequence becomes U+FFFD.
-- The pattern finds, in hexadecimal, one character or the longest start of one, else one byte.
SELECT topic, partition_id, msg_offset, texts[1] AS key, texts[2] AS value, timestamp,
       value AS raw_value
FROM (
    SELECT *, [
        array_to_string([
            coalesce(try(decode(unhex(piece))), chr(65533))
            FOR piece IN regexp_extract_all(
                hex(bytes),
                '(?:C[2-9A-F]|D.)[89AB].'
                || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}'
                || '|(?:[0-7].)+|..')
        ], '')
        FOR bytes IN [key, value]
    ] AS texts
    FROM topic_messages
    WHERE topic IN ('orders', 'customers', 'inventory', 'payments')
)
