-- uses: unstored_observations, high_water_marks
SELECT o.*
FROM unstored_observations o JOIN high_water_marks USING (msm_id) JOIN measurements m USING (msm_id)
WHERE if(mark IS NULL, o.ts >= m.ts, o.ts >= mark - 300 AND mark < (SELECT max("timestamp") FROM raw_results))
