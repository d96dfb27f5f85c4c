-- uses: command_ranges, selections, accepted_rows
-- The rows that each reporting command covers, as a view of its own.
SELECT command_id AS view_id, r.* EXCLUDE (view_id)
FROM command_ranges JOIN selections USING (command_id) JOIN accepted_rows r USING (msm_id)
WHERE r.ts BETWEEN from_ts AND to_ts
