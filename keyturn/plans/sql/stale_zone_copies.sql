-- uses: usable_signed_answers
WITH merged AS MATERIALIZED (
    SELECT zone_id, target, ts, max(signature.expiration) AS expiry
    FROM usable_signed_answers, unnest(signatures) AS listed(signature)
    WHERE monitoring_goal = 'pubdelay' AND query_type = 'soa' GROUP BY ALL
), judged AS (
    SELECT own.*, own.ts - min(newer.ts) AS lag_s, coalesce(lag_s > any_value(pub_interval), false) AS stale
    FROM merged own JOIN settings USING (zone_id)
    LEFT JOIN merged newer ON newer.zone_id = own.zone_id AND newer.expiry > own.expiry
    GROUP BY own.zone_id, own.target, own.ts, own.expiry
), numbered AS (
    SELECT *, lead(ts) OVER server AS following, count(*) FILTER (NOT stale) OVER server AS run
    FROM judged WINDOW server AS (PARTITION BY zone_id, target ORDER BY ts)
)
SELECT zone_id, target, min(ts) AS first_ts, max(ts) AS last_ts, last(following ORDER BY ts) AS next_ts,
       count(*) AS polls, max(lag_s) AS max_lag_s, min(expiry - ts) AS min_margin_s
FROM numbered WHERE stale GROUP BY zone_id, target, run
