-- uses: parsed_rows
SELECT DISTINCT * FROM parsed_rows WHERE key_tag IS NOT NULL OR return_code IS NOT NULL
