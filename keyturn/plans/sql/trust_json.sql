-- uses: trust_chain
SELECT zone_id, bucket,
       '{"' || bucket || '":{'
           || string_agg('"' || target || '":{' || members || '}', ',' ORDER BY target) || '}}' AS doc
FROM (
    SELECT zone_id, bucket, target,
           string_agg('"' || state || '":{"probes":' || probes || ',"share":' || coalesce(share::VARCHAR, 'null')
                      || '}', ',' ORDER BY state DESC) AS members
    FROM trust_chain GROUP BY ALL
)
GROUP BY zone_id, bucket
