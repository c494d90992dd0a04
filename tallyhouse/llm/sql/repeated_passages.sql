WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead = 50 AS whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT *, whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), verdicts AS (
    SELECT doc_id, word, place,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN verdicts USING (doc_id)
GROUP BY doc_id
