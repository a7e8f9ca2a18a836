WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS term FROM documents)
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n, sum(tf) / count(DISTINCT doc_id) AS mean_length FROM postings
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY doc_id) AS length
    FROM postings, corpus
), impacts AS (
    SELECT
        doc_id,
        term,
        ln(1 + (n - df + 0.5) / (df + 0.5))
            * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / mean_length)) AS impact
    FROM counted
), scored AS (
    SELECT q.doc_id AS query_id, d.doc_id, sum(ceil(impact * pow(2, 30))) / pow(2, 30) AS score
    FROM postings AS q JOIN impacts AS d USING (term)
    WHERE q.doc_id % 20 = 0
    GROUP BY ALL
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id,
    score
FROM scored
QUALIFY rank <= 10
