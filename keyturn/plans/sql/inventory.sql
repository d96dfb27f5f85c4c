-- The inventory with each key's record data as hex digits, and its tag.
WITH cleaned AS (
    SELECT *, regexp_replace(public_key, '[ \t\n\v\f\r]', '', 'g') AS text FROM zone_keys
), decoded AS (
    SELECT *, if(regexp_full_match(text, '[A-Za-z0-9+/]*={0,2}'), hex(try(from_base64(text))), NULL) AS digits
    FROM cleaned
), summed AS (
    SELECT *, if(flags BETWEEN 0 AND 65535 AND protocol BETWEEN 0 AND 255 AND algorithm BETWEEN 0 AND 255,
                 printf('%04X%02X%02X', flags, protocol, algorithm) || digits, NULL) AS data,
           list_sum([('0x' || rpad(word, 4, '0'))::INT FOR word IN regexp_extract_all(data, '.{1,4}')]) AS total
    FROM decoded
)
SELECT key_id, zone_id, flags, algorithm, data, (length(digits) // 2)::INT AS key_bytes,
       ((total % 65536 + total // 65536) % 65536)::INT AS key_tag
FROM summed
