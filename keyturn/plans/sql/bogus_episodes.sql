-- uses: states
WITH episodes AS (
    SELECT zone_id, target, vp, width, min(bucket) AS start_ts, max(bucket) + width AS end_ts, count(*) AS buckets
    FROM (
        SELECT *, bucket - width * row_number() OVER (PARTITION BY zone_id, target, vp ORDER BY bucket) AS run
        FROM states WHERE state = 'bogus'
    )
    GROUP BY zone_id, target, vp, width, run
)
SELECT zone_id, target, vp, start_ts, end_ts, buckets, max(state) FILTER (bucket = start_ts - width) AS state_before,
       max(state) FILTER (bucket = end_ts) AS state_after
FROM episodes JOIN states USING (zone_id, target, vp, width)
GROUP BY ALL
