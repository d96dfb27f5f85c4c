-- uses: responses
-- Each distinct message that is proper base64 and has a header, as hex digits.
SELECT abuf, digits, length(digits) // 2 AS size,
       try_cast('0x' || digits[5:8] AS INT) AS header_bits,
       try_cast('0x' || digits[9:12] AS INT) AS questions,
       try_cast('0x' || digits[13:16] AS INT) AS answers
FROM (
    SELECT abuf, hex(try(from_base64(abuf))) AS digits
    FROM (SELECT DISTINCT abuf FROM responses)
    WHERE regexp_full_match(abuf, '[A-Za-z0-9+/]*={0,2}') AND length(abuf) % 4 = 0
)
WHERE length(digits) >= 24
