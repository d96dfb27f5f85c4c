-- uses: usable_signed_answers
WITH signed AS (
    SELECT zone_id, monitoring_goal, target, ts, ttl_dnskey, [s.name FOR s IN signatures] AS signers,
           unnest(signatures, recursive := true)
    FROM usable_signed_answers WHERE query_type = 'soa'
), served AS (
    SELECT zone_id, ts, [k.name FOR k IN keys] AS names
    FROM usable_signed_answers WHERE query_type = 'dnskey' AND monitoring_goal = 'pubdelay'
), held AS (
    SELECT zone_id, name, min(ts) AS first_held, max(ts) AS last_held
    FROM (SELECT *, unnest(names) AS name FROM served) GROUP BY ALL
), clashes AS (
    SELECT zone_id, name, count(DISTINCT (target, signed.ts)) AS exposed,
           bool_or(coalesce(served.ts < first_held, true)) AS used_early,
           bool_or(coalesce(served.ts > last_held, true)) AS dropped_early
    FROM signed JOIN served USING (zone_id) LEFT JOIN held USING (zone_id, name)
    WHERE monitoring_goal = 'pubdelay' AND served.ts BETWEEN signed.ts - ttl_dnskey AND signed.ts + ttl
      AND NOT list_has_any(signers, names)
    GROUP BY ALL
)
SELECT zone_id, algorithm, key_tag,
       min(ts) FILTER (monitoring_goal = 'pubdelay') AS first_signed,
       max(ts) FILTER (monitoring_goal = 'pubdelay') AS last_signed,
       min(ts) FILTER (monitoring_goal = 'propdelay') AS first_resolved,
       max(ts) FILTER (monitoring_goal = 'propdelay') AS last_resolved,
       coalesce(exposed, 0) AS exposed, used_early IS TRUE AS used_early, dropped_early IS TRUE AS dropped_early
FROM signed LEFT JOIN clashes USING (zone_id, name)
GROUP BY ALL HAVING first_signed IS NOT NULL
