-- uses: unstored_observations
SELECT * FROM unstored_observations
