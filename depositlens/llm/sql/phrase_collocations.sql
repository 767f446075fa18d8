-- Every phrase of up to four words is listed and counted, frequent or not.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([
            array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
        ]) AS phrase
        FROM pieces, range(1, 5) sizes(size)
    )
    GROUP BY lang, phrase HAVING f >= 30
),
absorbed AS (
    SELECT part.lang, part.phrase
    FROM frequent whole, range(1, 4) starts(first), range(2, 5) ends(last), frequent part
    WHERE part.lang = whole.lang AND part.phrase = array_to_string(whole.words[first:last], ' ')
        AND part.phrase <> whole.phrase AND 100 * whole.f >= 80 * part.f
),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
        (2000000 * c.f::HUGEINT // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) c
    JOIN frequent head ON head.lang = c.lang AND head.phrase = array_to_string(c.words[:k], ' ')
    JOIN frequent tail ON tail.lang = c.lang AND tail.phrase = array_to_string(c.words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored ANTI JOIN absorbed USING (lang, phrase) JOIN totals USING (lang)
QUALIFY rank <= 2000
