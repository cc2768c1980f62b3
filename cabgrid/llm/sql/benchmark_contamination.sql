WITH texts AS (
  SELECT id, is_item,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark)
), widths AS (
  SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
  SELECT id, is_item, width, unnest(range(len(words) - width + 1)) AS first_word,
         unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
  FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hit_words AS (
  SELECT doc.id, cast(item.id AS VARCHAR) AS item_id, unnest(range(doc.first_word, doc.first_word + doc.width)) AS word
  FROM windows AS doc JOIN windows AS item USING (phrase)
  WHERE item.is_item AND NOT doc.is_item
), hits AS (
  SELECT id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
