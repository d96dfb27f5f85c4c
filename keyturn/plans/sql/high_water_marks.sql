SELECT msm_id, max(d.ts) FILTER (d.ts >= m.ts) AS mark, count(*) FILTER (d.ts >= m.ts) AS stored_rows
FROM measurements m LEFT JOIN measurement_data d USING (msm_id, monitoring_goal, query_type, target)
GROUP BY msm_id
