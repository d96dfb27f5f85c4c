-- uses: accepted_rows
SELECT msm_id, monitoring_goal, query_type, target, ts, vp,
       '{' || concat_ws(', ', '"algorithm": ' || algorithm, '"protocol": ' || protocol, '"flags": ' || flags,
                        '"key_tag": ' || key_tag, '"return_code": ' || to_json(return_code)) || '}' AS vals
FROM accepted_rows
