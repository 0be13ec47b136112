WITH split AS ({{document_words documents}}),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
),
windows AS (
    SELECT doc_id, place, n_words,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS wording
    FROM words
),
copied AS (
    SELECT doc_id, place FROM windows WHERE place + 12 <= n_words QUALIFY doc_id > min(doc_id) OVER (PARTITION BY wording)
),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM copied),
staying AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN staying USING (doc_id)
