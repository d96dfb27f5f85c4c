-- uses: state_shares, store=ingested_store, bucketed_rows=rows_by_poll
WITH judged AS (
    SELECT *, total > 0 AND coalesce(
        10 * probes * was_total >= total * (10 * was_bogus + was_total), 10 * probes >= total
    ) AS alarming
    FROM state_shares now, LATERAL (
        SELECT sum(probes) AS was_bogus, sum(total) AS was_total FROM (
            FROM state_shares earlier
            WHERE earlier.zone_id = now.zone_id AND earlier.target = now.target AND earlier.state = 'bogus'
              AND earlier.view_id = 4 AND earlier.total > 0 AND earlier.bucket < now.bucket
            ORDER BY earlier.bucket DESC LIMIT 3
        )
    )
    WHERE state = 'bogus'
)
SELECT zone_id, bucket, target, view_id AS poll, bucket + (view_id * width + 3) // 4 AS as_of_ts,
       CASE WHEN NOT alarming THEN 'withdrawn' WHEN was_total IS NULL THEN 'started_high' ELSE 'raised' END AS event,
       total, probes / nullif(total, 0) * 100 AS bogus_share, was_bogus / was_total * 100 AS baseline_share
FROM judged
QUALIFY alarming <> lag(alarming, 1, false) OVER (PARTITION BY zone_id, bucket, target ORDER BY view_id)
