-- uses: command_ranges, selections, high_water_marks
SELECT *, (SELECT count(*) FROM raw_results
           WHERE msm_id = p.msm_id AND "timestamp" BETWEEN fetch_from AND to_ts) AS results
FROM (
    SELECT command_id, msm_id, mark,
           CASE WHEN mark IS NULL THEN 'full' WHEN mark < to_ts THEN 'resume' ELSE 'skip' END AS mode,
           CASE mode WHEN 'full' THEN ts WHEN 'resume' THEN mark - 300 END AS fetch_from, to_ts
    FROM command_ranges JOIN selections USING (command_id) JOIN high_water_marks USING (msm_id)
) p
