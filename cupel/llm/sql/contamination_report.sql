WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, text FROM benchmark
), worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([words[n:n + 9] FOR n IN generate_series(1, greatest(len(words) - 9, 1))]) AS gram
    FROM worded WHERE is_item AND len(words) > 0
), places AS (
    SELECT id AS doc_id, unnest(generate_series(1, len(words) - size + 1)) AS start,
           unnest([words[n:n + size - 1] FOR n IN generate_series(1, len(words) - size + 1)]) AS gram
    FROM worded, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM places JOIN windows USING (gram)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM worded LEFT JOIN hits ON doc_id = id WHERE NOT is_item GROUP BY id
