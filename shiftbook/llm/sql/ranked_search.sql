WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), occurrences AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), terms AS (
    SELECT side, id, term, count(*) AS tf FROM occurrences GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
        sum(tf) OVER (PARTITION BY id) AS doc_terms,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms
    WHERE side = 'document'
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), impacts AS (
    SELECT doc_id, term,
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT AS weight,
        75 + 25 * doc_terms * n_docs // n_terms AS normaliser,
        weight * (1000000000 * tf // (1000 * tf + 12 * normaliser)) AS impact
    FROM postings, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(tf * impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term)
    WHERE side = 'item'
    GROUP BY ALL
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
