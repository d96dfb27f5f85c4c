-- uses: delivered_observations
SELECT DISTINCT * EXCLUDE (abuf, stored_timestamp)
FROM delivered_observations
WHERE stored_timestamp IS NULL OR stored_timestamp <= ts + 300
