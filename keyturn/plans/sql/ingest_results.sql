-- uses: delivered_observations
SELECT DISTINCT * EXCLUDE (abuf, stored_timestamp) FROM delivered_observations
