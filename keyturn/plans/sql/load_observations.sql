-- uses: bucketed_rows
SELECT zone_id, msm_id, monitoring_goal, query_type, target, ts, vp, key_class, key_tag, return_code, bucket
FROM bucketed_rows
