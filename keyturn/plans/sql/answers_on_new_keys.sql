-- uses: key_timeline, answers_given
SELECT *, list_contains(key_set, key_class || ':' || key_tag) AS has_key, ts - first_published AS elapsed
FROM key_timeline JOIN answers_given USING (zone_id, query_type)
WHERE introduced
