-- uses: downloaded_results
SELECT msm_id, prb_id, "timestamp" AS ts, stored_timestamp AS stored_ts,
       coalesce(list_count(resultset), 1)::INT AS responses,
       list_count(coalesce([r.result.abuf FOR r IN resultset], [result.abuf]))::INT AS messages
FROM downloaded_results
