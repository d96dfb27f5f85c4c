-- uses: import_store, enlarged_store
SELECT 0 AS view_id, * FROM import_store
UNION ALL
SELECT * REPLACE (1 AS view_id) FROM enlarged_store
