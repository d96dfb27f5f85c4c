WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    FROM numbered
    WHERE vec_id IS NOT NULL AND len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.place, a.vec_id, b.vec_id AS other_id FROM usable a, usable b
    WHERE a.place <> b.place AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM numbered
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.place = numbered.place) AS n_links,
       component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered LEFT JOIN (SELECT vec_id, min(other_id) AS component_id FROM reached GROUP BY vec_id) USING (vec_id)
