WITH
texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, unnest(
        list_transform(range(1, greatest(len(words) - 11, 2)), lambda i: array_to_string(words[i:i + 12], ' '))
    ) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT id AS doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(
        list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))
    ) AS phrase
    FROM worded, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM document_windows JOIN item_windows USING (width, phrase)
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
GROUP BY id, n_words
