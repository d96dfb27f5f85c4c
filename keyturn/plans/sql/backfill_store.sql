-- uses: registered, import_store, ingest_results, unstored_observations, incremental_ingest
SELECT *, stored_rows + added_rows AS total_rows
FROM (
    SELECT msm_id, zone_id,
           (SELECT count(*) FROM import_store WHERE msm_id = m.msm_id) AS stored_rows,
           (SELECT count(*) FROM ingest_results WHERE msm_id = m.msm_id) AS offered_rows,
           (SELECT count(*) FROM unstored_observations WHERE msm_id = m.msm_id) AS added_rows,
           (SELECT count(*) FROM (FROM unstored_observations EXCEPT FROM incremental_ingest)
            WHERE msm_id = m.msm_id) AS recovered_rows
    FROM registered m
)
