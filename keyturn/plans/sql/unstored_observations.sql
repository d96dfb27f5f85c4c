-- uses: ingest_results, import_store
SELECT * FROM ingest_results
EXCEPT
SELECT m.zone_id, s.* FROM import_store s JOIN measurements m USING (msm_id)
