-- uses: state_shares
SELECT zone_id, bucket, target,
       max(probes / nullif(total, 0) * 100) FILTER (state = 'secure') AS secure_share,
       max(probes / nullif(total, 0) * 100) FILTER (state = 'insecure') AS insecure_share,
       max(probes / nullif(total, 0) * 100) FILTER (state = 'bogus') AS bogus_share,
       'trustchain_' || target AS chart, strftime(make_timestamp(bucket * 1000000), '%Y-%m-%d %H:%M') AS time_label
FROM state_shares GROUP BY ALL
