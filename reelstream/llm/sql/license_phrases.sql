WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
),
places AS (
    SELECT row_no, place,
           concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead, '') AS phrase,
           CASE WHEN starts_with(phrase, 'cc by ') THEN 'cc-by'
                WHEN phrase = 'general public license ' THEN 'gpl'
                WHEN phrase = 'all rights reserved ' THEN 'reserved' END AS label
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place)
)
SELECT doc_id,
       count(place) AS n_words,
       count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word,
       max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id
