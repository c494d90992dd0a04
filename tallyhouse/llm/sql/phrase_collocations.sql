WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(string_split_regex(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, words[start : start + size - 1] AS phrase, count(*) AS uses
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM pieces), range(1, 6) AS _(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
    HAVING uses >= 100
), inner_parts AS (
    SELECT lang, phrase[start : stop] AS phrase, max(uses) AS longer
    FROM frequent, range(1, 6) AS starts(start), range(1, 6) AS stops(stop)
    WHERE start < stop AND stop <= len(frequent.phrase) AND stop - start + 1 < len(frequent.phrase)
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, uses AS a, unnest(range(1, len(phrase))) AS k
    FROM frequent LEFT JOIN inner_parts USING (lang, phrase)
    WHERE (longer >= uses) IS NOT TRUE
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.phrase, ' ') AS phrase, a, head.uses AS l,
           tail.uses AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN sizes ON sizes.lang = cuts.lang
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = cuts.phrase[: k]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.phrase = cuts.phrase[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
