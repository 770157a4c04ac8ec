WITH lowered AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS length, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1),
        lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM worded WHERE side = 'item' AND len(words) > 0
), phrases AS (
    SELECT id, unnest(range(1, len(words) - length + 2)) AS start, unnest(list_transform(
        range(1, len(words) - length + 2),
        lambda i: array_to_string(words[i:i + length - 1], ' '))) AS phrase
    FROM (
        SELECT id, words, unnest((SELECT list(DISTINCT length) FROM windows)) AS length
        FROM worded WHERE side = 'document'
    )
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + length)) AS word
        FROM phrases JOIN windows USING (phrase)
    ) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE side = 'document'
