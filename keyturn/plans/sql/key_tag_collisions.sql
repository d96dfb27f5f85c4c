-- uses: inventory
SELECT zone_id, key_tag, count(DISTINCT data) AS distinct_keys, list(key_id ORDER BY key_id) AS key_ids
FROM inventory WHERE key_tag IS NOT NULL GROUP BY ALL HAVING distinct_keys >= 2
