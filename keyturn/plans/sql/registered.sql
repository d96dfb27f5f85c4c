-- uses: settings
SELECT *, if(query_type = 'ds', ttl_ds, ttl_dnskey) AS record_ttl
FROM measurements JOIN settings USING (zone_id)
