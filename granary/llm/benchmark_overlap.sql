WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), item_places AS (
    SELECT id, words, least(len(words), 10) AS size, unnest(range(1, greatest(len(words) - 8, 2))) AS place
    FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT DISTINCT id AS item_id, size, words[place] AS opener, words[place : place + size - 1] AS passage FROM item_places
), document_words AS (
    SELECT id AS doc_id, unnest(words) AS opener, unnest(range(1, len(words) + 1)) AS place FROM split WHERE NOT is_item
), occurrences AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM (SELECT doc_id, place, size, words[place : place + size - 1] AS passage
          FROM document_words JOIN (SELECT DISTINCT opener, size FROM windows) USING (opener)
          JOIN split ON id = doc_id AND NOT is_item)
    JOIN windows USING (size, passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM occurrences GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id WHERE NOT is_item
