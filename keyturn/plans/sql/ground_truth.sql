-- uses: states
SELECT zone_id, vp, false AS added FROM excluded_vps WHERE vp IS NOT NULL
UNION
SELECT zone_id, vp, true FROM states WHERE state IN ('bogus', 'inconsistent')
