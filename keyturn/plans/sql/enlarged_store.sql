-- uses: import_store, incremental_ingest
SELECT 0 AS view_id, * FROM import_store
UNION ALL
SELECT 0, * EXCLUDE (zone_id) FROM incremental_ingest
