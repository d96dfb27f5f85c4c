-- uses: filled_counts
SELECT *, round_even(probes / nullif(responders, 0) * 100 * 100, 0) / 100 AS share,
       nullif(probes, 0) / max(probes) OVER (
           PARTITION BY view_id, zone_id, monitoring_goal, query_type, bucket, target, key_class
       ) * 100 AS share_of_max
FROM filled_counts
WHERE key_class IN ('256', '257', 'DS')
