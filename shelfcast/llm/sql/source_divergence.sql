WITH
lowered AS MATERIALIZED (
    SELECT
        row_number() OVER () AS document,
        coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM lowered
),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 3),
sources AS (SELECT DISTINCT lang, source FROM lowered),
counts AS (
    SELECT lang, source, term, count(document)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        1 + 1000000000 * (n + 1) // (sum(n) OVER own + count(*) OVER own) AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 1)
            // (sum(n) OVER (PARTITION BY lang) + count(*) OVER own) AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares AS own JOIN shares AS other USING (lang, term)
    GROUP BY ALL
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT
    * REPLACE (value::BIGINT AS value),
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
