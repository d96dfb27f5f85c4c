-- uses: state_shares, analysed_rows=requested_rows
SELECT command_id, bucket, target, state, probes, share
FROM state_shares JOIN monitor_commands ON command_id = view_id
WHERE goal = 'trustchain'
