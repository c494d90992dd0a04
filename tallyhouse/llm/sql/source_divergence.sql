WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS MATERIALIZED (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS uses
    FROM occurrences
    GROUP BY ALL
    HAVING count(DISTINCT doc_id) >= 10
), language_shares AS (
    SELECT lang, term,
           1 + 1000000000::HUGEINT * (uses + 2) // sum(uses + 2) OVER (PARTITION BY lang) AS q
    FROM kept
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, q, count(doc_id) AS uses
    FROM sources JOIN language_shares USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (uses + 2)
                  // sum(uses + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), differences AS (
    SELECT a.lang, a.source, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares AS a JOIN shares AS b USING (lang, term)
    GROUP BY ALL
), pairs AS (
    SELECT a.lang, a.source, b.source AS item
    FROM sources AS a JOIN sources AS b ON a.lang = b.lang AND a.source <> b.source
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN differences USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares
    WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER
           AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 10
