-- uses: ingest_results
SELECT *, row_number() OVER (PARTITION BY msm_id ORDER BY ts, vp, vals) AS seq
FROM (
    SELECT msm_id, monitoring_goal, query_type, target, ts, vp,
           '{' || concat_ws(', ', '"algorithm": ' || algorithm, '"protocol": ' || protocol, '"flags": ' || flags,
                            '"key_tag": ' || key_tag, '"return_code": "' || return_code || '"') || '}' AS vals
    FROM ingest_results
)
