WITH texts AS (
    SELECT true AS is_doc, row_number() OVER () AS place, doc_id AS id, text FROM documents WHERE doc_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT false, 0, item_id, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT is_doc, place, id, term, count(*) AS tf
    FROM texts, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS found(term)
    GROUP BY ALL
), postings AS (
    SELECT place, id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER (PARTITION BY place) AS length, sum(tf) OVER () AS n_terms,
           count(DISTINCT place) OVER () AS n_docs
    FROM terms WHERE is_doc
), scores AS (
    SELECT asked.id AS item_id, doc_id, sum(
        asked.tf * floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * postings.tf // (1000 * postings.tf + 12 * (75 + 25 * length * n_docs // n_terms)))
    )::BIGINT AS score
    FROM terms asked JOIN postings USING (term) WHERE NOT asked.is_doc GROUP BY asked.id, postings.place, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
