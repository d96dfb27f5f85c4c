-- uses: bucketed_rows
SELECT *, key_class || ':' || key_tag AS key_name
FROM bucketed_rows
WHERE query_type = 'ds' AND key_class = 'DS' OR query_type = 'dnskey' AND key_class <> 'DS'
