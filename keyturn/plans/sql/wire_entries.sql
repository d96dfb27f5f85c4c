-- uses: wire_messages
-- The sound questions and answers of each message, found by walking it one label at a time.
WITH RECURSIVE walk (abuf, digits, questions, entries, entry, here, resume, owner, pointers) AS (
    SELECT abuf, digits, questions, questions + answers, 0, 12, NULL::INT, '', []::INT[]
    FROM wire_messages
    WHERE questions + answers > 0
    UNION ALL
    SELECT abuf, digits, questions, entries, entry + (byte = 0)::INT,
           CASE WHEN byte >= 192 THEN try_cast('0x' || substr(digits, 2 * here + 1, 4) AS INT) - 49152
                WHEN byte > 0 THEN here + byte + 1
                WHEN entry < questions THEN fields + 4
                ELSE fields + 10 + try_cast('0x' || substr(digits, 2 * fields + 17, 4) AS INT) END,
           CASE WHEN byte >= 192 THEN coalesce(resume, here + 2) WHEN byte > 0 THEN resume END,
           CASE WHEN byte >= 192 THEN owner
                WHEN byte > 0 THEN owner || substr(digits, 2 * here + 3, 2 * byte) || '2E'
                ELSE '' END,
           CASE WHEN byte >= 192 THEN pointers || [here] WHEN byte > 0 THEN pointers ELSE [] END
    FROM (
        SELECT *, try_cast('0x' || substr(digits, 2 * here + 1, 2) AS INT) AS byte, coalesce(resume, here + 1) AS fields
        FROM walk
        WHERE here >= 0
    )
    WHERE byte NOT BETWEEN 64 AND 191 AND NOT list_contains(pointers, here) AND (byte > 0 OR entry + 1 < entries)
), named AS (
    SELECT abuf, entry - questions AS pos, owner, substr(digits, 2 * coalesce(resume, here + 1) + 1) AS rest
    FROM walk
    WHERE here >= 0 AND substr(digits, 2 * here + 1, 2) = '00'
)
SELECT abuf, pos, owner,
       try_cast('0x' || rest[1:4] AS INT) AS rr_type,
       try_cast('0x' || rest[9:16] AS BIGINT) AS ttl,
       try_cast('0x' || rest[17:20] AS INT) AS data_length,
       substr(rest, 21, 2 * data_length) AS data
FROM named
WHERE if(pos < 0, length(rest) >= 8,
         length(rest) >= 20 + 2 * data_length AND (rr_type NOT IN (43, 48) OR data_length >= 4))
