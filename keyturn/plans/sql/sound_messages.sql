-- uses: wire_messages, wire_entries
SELECT abuf,
       coalesce(['NOERROR', 'FORMERR', 'SERVFAIL', 'NXDOMAIN', 'NOTIMP', 'REFUSED'][header_bits % 16 + 1],
                (header_bits % 16)::VARCHAR) AS return_code,
       header_bits // 512 % 2 = 1 AS truncated, answers, size::INT AS size_bytes
FROM wire_messages m
WHERE questions + answers = (SELECT count(*) FROM wire_entries e WHERE e.abuf = m.abuf)
