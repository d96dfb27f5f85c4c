-- The usable results in the downloaded lines, laid out like raw_results.
WITH items AS (
    SELECT unnest(CASE json_type(value) WHEN 'OBJECT' THEN [value] WHEN 'ARRAY' THEN value -> '$[*]' END) AS item
    FROM (SELECT try_cast(line AS JSON) AS value FROM result_lines)
), typed AS (
    SELECT item,
           [if(json_type(item -> name) LIKE '%BIGINT', try_cast(item ->> name AS BIGINT), NULL)
            FOR name IN ['msm_id', 'prb_id', 'timestamp', 'stored_timestamp']] AS numbers,
           [if(json_type(response) = 'OBJECT', {
                dst_addr: if(json_type(response -> 'dst_addr') = 'VARCHAR', response ->> 'dst_addr', NULL),
                error: response ->> 'error',
                result: {
                    rt: try_cast(response ->> '$.result.rt' AS DOUBLE),
                    abuf: if(json_type(response -> '$.result.abuf') = 'VARCHAR', response ->> '$.result.abuf', NULL)
                }
            }, NULL) FOR response IN [item] || (item -> '$.resultset[*]')] AS responses
    FROM items
)
SELECT numbers[1] AS msm_id, numbers[2] AS prb_id, numbers[3] AS "timestamp", numbers[4] AS stored_timestamp,
       unnest(responses[1]),
       if(json_type(item -> 'resultset') = 'ARRAY', responses[2:], NULL) AS resultset
FROM typed
WHERE list_count(numbers[1:3]) = 3
