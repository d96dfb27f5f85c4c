-- uses: states
SELECT s.zone_id, s.bucket, s.target, coalesce(p.state, 'absent') AS from_state, s.state AS to_state, count(*) AS vps
FROM states s LEFT JOIN states p
    ON p.zone_id = s.zone_id AND p.target = s.target AND p.vp = s.vp AND p.bucket = s.bucket - s.width
GROUP BY ALL
