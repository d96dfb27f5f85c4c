SELECT *, if(address LIKE '%:%', 6, 4) AS af
FROM (
    SELECT *, unnest(pieces) AS address, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, regexp_split_to_array(addresses, '[, \t\n\v\f\r]') AS pieces FROM nameservers)
)
WHERE address <> '' AND relationship IN ('child', 'parent')
