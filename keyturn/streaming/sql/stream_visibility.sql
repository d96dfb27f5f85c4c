-- uses: key_shares, bucketed_rows=epoch_bucketed_rows
SELECT * EXCLUDE (view_id, share_of_max) FROM key_shares WHERE probes > 0
