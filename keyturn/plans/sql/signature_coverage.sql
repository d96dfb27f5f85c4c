-- uses: usable_signed_answers
WITH answers AS (
    SELECT *, floor(ts / 86400)::BIGINT * 86400 AS day_ts,
           count(DISTINCT vp) OVER (PARTITION BY zone_id, monitoring_goal, day_ts) AS responders
    FROM usable_signed_answers WHERE query_type = 'dnskey'
), signed AS (
    SELECT *, [s FOR s IN signatures IF s.name = signer] AS own, [k.flags FOR k IN keys IF k.name = signer] AS named,
           list_max([s.expiration FOR s IN own]) - ts AS margin
    FROM (SELECT *, unnest(if(len(signatures) = 0, ['none'], [s.name FOR s IN signatures])) AS signer FROM answers)
)
SELECT zone_id, monitoring_goal, day_ts, signer, min(list_min(named)) AS flags, responders, count(DISTINCT vp) AS vps,
       count(DISTINCT vp) FILTER (len(named) > 0 AND true IN [s.is_current FOR s IN own]) AS covered,
       min(margin) AS min_margin_s, max(margin) AS max_margin_s
FROM signed GROUP BY zone_id, monitoring_goal, day_ts, signer, responders
