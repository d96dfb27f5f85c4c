-- uses: key_shares, analysed_rows=requested_rows
SELECT view_id AS command_id, bucket, target, key_class, key_tag, probes, responders, share FROM key_shares
