-- uses: plan_measurements
SELECT *, false AS added FROM measurements
UNION ALL
SELECT msm_id, zone_id, monitoring_goal, query_type, target, replied_ts, true, true
FROM platform_replies JOIN plan_measurements USING (command_id, pos)
WHERE ok AND msm_id IS NOT NULL AND msm_id NOT IN (SELECT msm_id FROM measurements)
QUALIFY row_number() OVER (PARTITION BY msm_id ORDER BY replied_ts, command_id, pos) = 1
