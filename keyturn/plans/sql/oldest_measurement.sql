SELECT zone_id, msm_id, ts AS registered_ts, if(msm_id IS NULL, 'area', 'msm') AS source_type,
       (SELECT count(DISTINCT split_part(vp, '_', 1)) FROM measurement_data WHERE msm_id = m.msm_id) AS known_probes
FROM (
    SELECT * FROM zones LEFT JOIN measurements USING (zone_id)
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY ts, msm_id) = 1
) m
