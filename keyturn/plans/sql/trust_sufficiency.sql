-- uses: rcode_counts
SELECT zone_id, count(DISTINCT bucket) AS buckets, count(DISTINCT query_type) AS query_types,
       count(DISTINCT return_code) AS return_codes,
       buckets >= 2 AND query_types = 2
           AND count(DISTINCT return_code) FILTER (return_code IN ('NOERROR', 'SERVFAIL')) = 2 AS sufficient
FROM zones LEFT JOIN rcode_counts USING (zone_id) GROUP BY zone_id
