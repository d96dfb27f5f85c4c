-- uses: key_shares
SELECT * EXCLUDE (view_id, monitoring_goal, share_of_max) FROM key_shares WHERE monitoring_goal = 'propdelay'
