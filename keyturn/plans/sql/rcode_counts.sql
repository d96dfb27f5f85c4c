-- uses: bucketed_rows
SELECT zone_id, bucket, target, vp, query_type, return_code, count(*) AS responses
FROM bucketed_rows WHERE monitoring_goal = 'trustchain' GROUP BY ALL
