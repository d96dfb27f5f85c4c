WITH polls AS (
    SELECT prb_id, "timestamp" AS ts, count(DISTINCT msm_id) AS results FROM raw_results GROUP BY ALL
), starts AS (
    SELECT prb_id, ts AS start_ts FROM polls
    QUALIFY coalesce(ts - lag(ts) OVER (PARTITION BY prb_id ORDER BY ts), 3600) >= 3600
)
SELECT p.prb_id, start_ts, max(ts) AS end_ts, sum(results)::BIGINT AS results
FROM polls p ASOF JOIN starts s ON p.prb_id = s.prb_id AND ts >= start_ts
GROUP BY ALL
