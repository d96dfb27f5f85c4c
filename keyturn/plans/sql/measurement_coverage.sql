-- uses: registered
SELECT msm_id, prb_id, count(*) AS polls, min(polled) AS first_ts, max(polled) AS last_ts, max(gap) AS longest_gap_s,
       sum(greatest(0, (4 * gap + doubled) // (2 * doubled) - 1))::BIGINT AS missed
FROM (
    SELECT *, polled - lag(polled) OVER (PARTITION BY msm_id, prb_id ORDER BY polled) AS gap,
           CASE monitoring_goal WHEN 'pubdelay' THEN 2 * pub_interval WHEN 'propdelay' THEN 2 * record_ttl
                ELSE ttl_dnskey END AS doubled
    FROM (SELECT DISTINCT msm_id, prb_id, "timestamp" AS polled FROM raw_results) JOIN registered USING (msm_id)
)
GROUP BY ALL
