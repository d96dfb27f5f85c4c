-- uses: key_counts, store=store_before_and_after
SELECT *, CASE WHEN old_probes IS NULL THEN 'insert' WHEN probes IS NULL THEN 'delete' ELSE 'update' END AS change
FROM (SELECT * EXCLUDE (view_id) FROM key_counts WHERE view_id = 1)
NATURAL FULL JOIN (
    SELECT * EXCLUDE (view_id) RENAME (probes AS old_probes, responders AS old_responders)
    FROM key_counts WHERE view_id = 0
)
WHERE probes IS DISTINCT FROM old_probes OR responders IS DISTINCT FROM old_responders
