-- Zones with the defaults filled in.
SELECT zone_id, zone_name, valid_name, bogus_name,
       if(ttl_dnskey >= 1, ttl_dnskey, 3600)::BIGINT AS ttl_dnskey,
       if(ttl_ds >= 1, ttl_ds, 3600)::BIGINT AS ttl_ds,
       if(pub_interval >= 1, pub_interval, 300)::BIGINT AS pub_interval
FROM zones
