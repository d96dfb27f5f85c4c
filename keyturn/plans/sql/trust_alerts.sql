-- uses: state_shares, key_timeline
SELECT zone_id, target, bucket, total, probes / total * 100 AS bogus_share,
       was_bogus / was_total * 100 AS baseline_share,
       (SELECT max(first_published) FROM key_timeline
        WHERE zone_id = b.zone_id AND introduced AND first_published < bucket + width) AS changed_ts
FROM (
    SELECT *, sum(probes) OVER earlier AS was_bogus, sum(total) OVER earlier AS was_total
    FROM state_shares WHERE state = 'bogus' AND total > 0
    WINDOW earlier AS (PARTITION BY zone_id, target ORDER BY bucket ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
) b
WHERE 10 * probes * was_total >= total * (10 * was_bogus + was_total)
