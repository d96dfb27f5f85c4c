-- uses: states, analysed_rows=registered_rows
SELECT zone_id, vp, count(state) AS state_rows, count(*) FILTER (state IN ('bogus', 'inconsistent')) AS bad_rows,
       max(bucket) FILTER (state IN ('bogus', 'inconsistent')) AS last_bad_bucket,
       CASE WHEN state_rows = 0 THEN 'unseen' WHEN bad_rows = 0 THEN 'healthy'
            WHEN max(bucket) > last_bad_bucket THEN 'recovered' ELSE 'failing' END AS verdict
FROM (SELECT DISTINCT * FROM excluded_vps WHERE vp IS NOT NULL) LEFT JOIN states USING (zone_id, vp)
GROUP BY zone_id, vp
