WITH texts(is_item, id, text) AS (
    SELECT true, item_id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS MATERIALIZED (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), onwards AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM worded WHERE NOT is_item)
), stretches AS MATERIALIZED (
    SELECT doc_id, start, array_to_string(words[:width], ' ') AS phrase
    FROM onwards, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
