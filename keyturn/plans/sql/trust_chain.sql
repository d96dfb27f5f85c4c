-- uses: state_shares
SELECT zone_id, bucket, target, state, probes, share FROM state_shares
