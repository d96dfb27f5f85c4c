-- uses: key_shares, store=enlarged_store
SELECT * EXCLUDE (view_id, monitoring_goal) FROM key_shares WHERE monitoring_goal = 'propdelay'
