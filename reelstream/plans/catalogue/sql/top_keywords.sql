WITH entries AS (
    SELECT unnest(json_extract(keywords, '$[*]')) AS entry
    FROM keywords SEMI JOIN movies_metadata USING (id)
)
SELECT json_extract_string(entry, '$.name') AS keyword_name, count(*) AS frequency
FROM entries
GROUP BY ALL
ORDER BY frequency DESC, keyword_name NULLS LAST
LIMIT 20
