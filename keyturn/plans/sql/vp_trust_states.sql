-- uses: states
SELECT * EXCLUDE (view_id, width) FROM states
