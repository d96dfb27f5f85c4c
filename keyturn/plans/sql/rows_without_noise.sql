-- uses: accepted_rows, requested_rows
-- The rows of the VPs that no ground-truth command finds fault with.
WITH tested AS (
    SELECT r.*, (ts - floor(min(ts) OVER (PARTITION BY view_id) / 86400)::BIGINT * 86400) // width AS step
    FROM requested_rows r JOIN monitor_commands ON command_id = view_id
    WHERE goal = 'groundtruth'
), noisy AS (
    SELECT zone_id, vp FROM tested
    GROUP BY view_id, zone_id, step, target, vp
    HAVING NOT (bool_or(query_type = 'valid' AND return_code = 'NOERROR')
                AND NOT bool_or(query_type = 'valid' AND return_code = 'SERVFAIL')
                AND count(DISTINCT return_code)
                    FILTER (query_type = 'bogus' AND return_code IN ('NOERROR', 'SERVFAIL')) = 1)
)
SELECT * FROM accepted_rows ANTI JOIN noisy USING (zone_id, vp)
