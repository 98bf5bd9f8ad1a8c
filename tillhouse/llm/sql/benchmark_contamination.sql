WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), item_windows AS (
    SELECT id AS item_id, len(run) AS size, array_to_string(run, ' ') AS phrase
    FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), hits AS (
    SELECT d.id, item_id, unnest(range(d.place, d.place + w.size)) AS hit_place
    FROM (SELECT id, place, run, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM runs WHERE NOT is_item) d
    JOIN item_windows w ON d.size = w.size AND array_to_string(d.run[1:d.size], ' ') = w.phrase
)
SELECT t.id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit_place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(hit_place) > 0 AS contaminated
FROM texts t LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY t.id
