-- uses: key_counts
SELECT * EXCLUDE (view_id) FROM key_counts
