-- uses: ingest_results
-- A store that holds the raw results' observations and nothing else.
SELECT 0 AS view_id, * EXCLUDE (zone_id) FROM ingest_results
