-- uses: sound_messages, wire_entries
WITH summed AS (
    SELECT *, list_sum([('0x' || rpad(word, 4, '0'))::INT FOR word IN regexp_extract_all(data, '.{1,4}')]) AS total
    FROM wire_entries SEMI JOIN sound_messages USING (abuf)
    WHERE pos >= 0
)
SELECT abuf, pos,
       if(owner = '', '.',
          array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(owner, '..')], '')) AS owner,
       rr_type, ttl,
       if(rr_type = 48, ('0x' || data[1:4])::INT, NULL) AS flags,
       if(rr_type = 48, ('0x' || data[5:6])::INT, NULL) AS protocol,
       ('0x' || CASE rr_type WHEN 48 THEN data[7:8] WHEN 43 THEN data[5:6] END)::INT AS algorithm,
       if(rr_type = 48, to_base64(unhex(data[9:])), NULL) AS public_key,
       CASE rr_type WHEN 48 THEN (total % 65536 + total // 65536) % 65536
                    WHEN 43 THEN ('0x' || data[1:4])::INT END::INT AS key_tag,
       if(rr_type = 43, ('0x' || data[7:8])::INT, NULL) AS digest_type,
       if(rr_type = 43, lower(data[9:]), NULL) AS digest
FROM summed
