SELECT zone_id, vp, edit_id
FROM (
    SELECT zone_id, vp, edit_id, op, edited_ts FROM exclusion_edits WHERE op IN ('add', 'remove')
    UNION ALL
    SELECT zone_id, vp, NULL, 'add', NULL FROM excluded_vps
)
WHERE vp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id, vp ORDER BY edited_ts DESC NULLS LAST, edit_id DESC) = 1 AND op = 'add'
