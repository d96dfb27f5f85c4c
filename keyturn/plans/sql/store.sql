-- uses: import_store
-- The store that analyses read. Rows with different view_id are analysed apart.
SELECT 0 AS view_id, * FROM import_store
