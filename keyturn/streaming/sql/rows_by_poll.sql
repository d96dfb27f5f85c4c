-- uses: epoch_bucketed_rows
-- View n holds each VP's last deciding answers to either test name in the first n quarters of every bucket.
SELECT * FROM (SELECT * REPLACE (unnest([1, 2, 3, 4]) AS view_id) FROM epoch_bucketed_rows)
WHERE 4 * (ts - bucket) < view_id * width AND return_code IN ('NOERROR', 'SERVFAIL')
QUALIFY ts = max(ts) OVER (PARTITION BY view_id, zone_id, monitoring_goal, bucket, target, vp, query_type)
