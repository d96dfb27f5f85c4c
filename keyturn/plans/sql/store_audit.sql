-- uses: parsed_rows, registered
SELECT msm_id, verdict, count(*) AS stored_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT msm_id, p.ts,
           CASE WHEN m.zone_id IS NULL THEN 'unregistered'
                WHEN (p.monitoring_goal, p.query_type, p.target) <> (m.monitoring_goal, m.query_type, m.target)
                    THEN 'mismatched'
                WHEN key_tag IS NULL AND return_code IS NULL THEN 'unreadable'
                WHEN EXISTS (FROM excluded_vps x WHERE x.zone_id = m.zone_id AND x.vp = p.vp) THEN 'excluded'
                WHEN p.ts < m.ts THEN 'early'
                ELSE 'ok' END AS verdict
    FROM parsed_rows p LEFT JOIN registered m USING (msm_id)
)
GROUP BY ALL
