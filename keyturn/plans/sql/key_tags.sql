-- uses: inventory
SELECT key_id, zone_id, flags, CASE flags WHEN 256 THEN 'ZSK' WHEN 257 THEN 'KSK' END AS role, key_bytes, key_tag
FROM inventory
