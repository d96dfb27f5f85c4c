-- The stored rows with the fields of their payloads.
WITH payloads AS (
    SELECT vals, try_cast(vals AS JSON) AS value,
           [if(json_type(value -> name) LIKE '%BIGINT', try_cast(value ->> name AS INT), NULL)
            FOR name IN ['algorithm', 'protocol', 'flags', 'key_tag']] AS numbers
    FROM (SELECT DISTINCT vals FROM measurement_data)
)
SELECT msm_id, monitoring_goal, query_type, target, ts, vp, numbers[1] AS algorithm, numbers[2] AS protocol,
       numbers[3] AS flags, numbers[4] AS key_tag, value ->> 'return_code' AS return_code
FROM measurement_data LEFT JOIN payloads USING (vals)
