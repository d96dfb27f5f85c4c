-- uses: states, bucketed_rows=epoch_bucketed_rows
SELECT zone_id, vp, min(bucket) AS first_bad_bucket FROM states WHERE state IN ('bogus', 'inconsistent') GROUP BY ALL
