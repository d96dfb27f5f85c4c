-- uses: states
WITH grid AS (
    SELECT *, unnest(['secure', 'insecure', 'bogus']) AS state
    FROM (SELECT DISTINCT view_id, width, zone_id, bucket, unnest(['4', '6']) AS target FROM states)
), counted AS (
    SELECT view_id, width, zone_id, bucket, target, state, count(vp) AS probes
    FROM grid NATURAL LEFT JOIN states GROUP BY ALL
)
SELECT *, sum(probes) OVER (PARTITION BY view_id, zone_id, bucket, target)::BIGINT AS total,
       round_even(probes / nullif(total, 0) * 100 * 100, 0) / 100 AS share
FROM counted
