-- Near words are found here by deleting one letter at a time, which needs no signatures.
WITH RECURSIVE occurrences AS (
    SELECT unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[a-z\x{C0}-\x{FF}]+'
    )) AS word
    FROM documents
),
words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
),
gaps AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
),
insertions AS (SELECT g.word, w.word AS other FROM gaps g JOIN words w ON w.word = g.rest),
near AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, other FROM insertions
    UNION SELECT other, word FROM insertions
),
commonest AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other,
        max(n) AS other_n
    FROM near JOIN words ON words.word = other GROUP BY near.word
),
forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
        CASE WHEN other_n >= 10 * n THEN other END AS form,
        CASE WHEN other_n >= 10 * n THEN other_n END AS form_n
    FROM words LEFT JOIN commonest USING (word)
),
paths(word, reached, steps) AS (
    SELECT word, word, 0 FROM forms
    UNION ALL SELECT p.word, form, steps + 1 FROM paths p JOIN forms f ON f.word = reached
    WHERE form IS NOT NULL
)
SELECT word, form, root, n, n_near, form_n
FROM forms JOIN (SELECT word, arg_max(reached, steps) AS root FROM paths GROUP BY word) USING (word)
