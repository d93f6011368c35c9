WITH
lowered AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT
            lang,
            size,
            unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY ALL
    HAVING count(*) >= 100
),
scored AS (
    SELECT
        whole.lang,
        whole.phrase,
        whole.f AS a,
        head.f AS l,
        tail.f AS r,
        n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM frequent) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent AS tail ON tail.lang = whole.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    JOIN totals ON totals.lang = whole.lang
    WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = whole.lang AND longer.size > whole.size AND longer.f = whole.f
            AND contains(' ' || longer.phrase || ' ', ' ' || whole.phrase || ' ')
    )
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
