-- uses: settings
WITH listed AS (
    SELECT DISTINCT * FROM (SELECT unnest(dnskeys, recursive := true) FROM signed_answers)
), decoded AS (
    SELECT *, regexp_replace(public_key, '[ \t\n\v\f\r]', '', 'g') AS text,
           if(regexp_full_match(text, '[A-Za-z0-9+/]*={0,2}'), hex(try(from_base64(text))), NULL) AS digits,
           regexp_extract_all(printf('%04X%02X%02X', flags, protocol, algorithm) || digits, '.{1,4}') AS words,
           list_sum([('0x' || rpad(word, 4, '0'))::INT FOR word IN words]) AS total
    FROM listed WHERE flags BETWEEN 0 AND 65535 AND protocol BETWEEN 0 AND 255 AND algorithm BETWEEN 0 AND 255
), keyed AS (
    SELECT answer_id, list({
        name: algorithm || ':' || (total % 65536 + total // 65536) % 65536, flags: flags, algorithm: algorithm, text: text
    }) AS keys
    FROM (SELECT answer_id, unnest(dnskeys, recursive := true) FROM signed_answers) NATURAL JOIN decoded
    WHERE total IS NOT NULL GROUP BY ALL
)
SELECT answer_id, zone_id, monitoring_goal, query_type, target, ts, vp, ttl_dnskey, coalesce(keys, []) AS keys,
       list_distinct([d.algorithm || ':' || d.key_tag FOR d IN coalesce(ds_records, [])]) AS ds,
       [{name: s.algorithm || ':' || s.key_tag, algorithm: s.algorithm, key_tag: s.key_tag, ttl: s.original_ttl,
         expiration: s.expiration, is_current: ts BETWEEN s.inception AND s.expiration}
        FOR s IN coalesce(rrsigs, [])
        IF s.type_covered = CASE query_type WHEN 'soa' THEN 6 WHEN 'ds' THEN 43 WHEN 'dnskey' THEN 48 END
           AND list_count([s.algorithm, s.key_tag, s.original_ttl, s.inception, s.expiration]) = 5] AS signatures
FROM signed_answers JOIN settings USING (zone_id) LEFT JOIN keyed USING (answer_id)
ANTI JOIN excluded_vps USING (zone_id, vp)
WHERE monitoring_goal IN ('pubdelay', 'propdelay') AND return_code = 'NOERROR'
  AND (query_type <> 'dnskey' OR keyed.keys IS NOT NULL)
