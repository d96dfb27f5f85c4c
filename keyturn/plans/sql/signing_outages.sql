-- uses: usable_signed_answers
WITH merged AS (
    SELECT zone_id, query_type, if(query_type = 'ds', '', target) AS target, ts, flatten(list(ds)) AS ds,
           [k.name FOR k IN flatten(list(keys))] AS names, flatten(list(signatures)) AS signatures
    FROM usable_signed_answers WHERE monitoring_goal = 'pubdelay' GROUP BY 1, 2, 3, 4
), anchored AS (
    SELECT a.*, list_intersect(a.names, parent.ds) AS anchors
    FROM merged a ASOF JOIN (FROM merged WHERE query_type = 'ds') parent USING (zone_id, ts)
    WHERE a.query_type = 'dnskey' AND len(parent.ds) > 0
    UNION ALL
    SELECT a.*, own.names
    FROM merged a ASOF JOIN (FROM merged WHERE query_type = 'dnskey') own USING (zone_id, target, ts)
    WHERE a.query_type = 'soa'
), judged AS (
    SELECT *, [s FOR s IN signatures IF s.name IN anchors] AS fitting,
           CASE WHEN len(signatures) = 0 THEN 'unsigned' WHEN len(fitting) = 0 THEN 'no_anchor'
                WHEN true IN [s.is_current FOR s IN fitting] THEN 'healthy'
                WHEN true IN [s.expiration < ts FOR s IN fitting] THEN 'expired' ELSE 'premature' END AS cause
    FROM anchored
), numbered AS (
    SELECT *, lead(ts) OVER server AS following,
           row_number() OVER server - row_number() OVER (PARTITION BY zone_id, query_type, target, cause ORDER BY ts) AS run
    FROM judged WINDOW server AS (PARTITION BY zone_id, query_type, target ORDER BY ts)
)
SELECT zone_id, query_type, target, min(ts) AS first_ts, max(ts) AS last_ts, last(following ORDER BY ts) AS next_ts,
       count(*) AS polls, cause
FROM numbered WHERE cause <> 'healthy' GROUP BY zone_id, query_type, target, cause, run
