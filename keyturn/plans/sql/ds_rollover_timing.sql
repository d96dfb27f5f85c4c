-- uses: usable_signed_answers
WITH shown AS MATERIALIZED (
    SELECT DISTINCT zone_id, query_type, ts,
           if(query_type = 'ds', ds, list_intersect([k.name FOR k IN keys], [s.name FOR s IN signatures])) AS names
    FROM usable_signed_answers WHERE monitoring_goal = 'pubdelay' AND query_type IN ('ds', 'dnskey')
), delegated AS (
    SELECT zone_id, ts, unnest(names) AS name FROM shown WHERE query_type = 'ds'
), changes AS (
    SELECT DISTINCT zone_id, new_ds, name AS old_ds, published_ts
    FROM (SELECT zone_id, name AS new_ds, min(ts) AS published_ts FROM delegated GROUP BY ALL)
    JOIN delegated USING (zone_id)
    WHERE ts < published_ts QUALIFY ts = max(ts) OVER (PARTITION BY zone_id, new_ds)
), marked AS (
    SELECT *, query_type = 'ds' AS at_parent,
           max(ts) FILTER (old_ds IN names AND new_ds NOT IN names) OVER side AS start_ts,
           min(ts) FILTER (new_ds IN names AND old_ds NOT IN names) OVER side AS end_ts
    FROM changes JOIN shown USING (zone_id) WINDOW side AS (PARTITION BY zone_id, new_ds, old_ds, query_type)
), timed AS (
    SELECT zone_id, new_ds, old_ds, published_ts,
           max(ts) FILTER (NOT at_parent AND old_ds IN names AND ts < end_ts)
           - min(ts) FILTER (at_parent AND new_ds IN names AND ts > start_ts) AS ds_min_s,
           max(end_ts) FILTER (NOT at_parent) - max(start_ts) FILTER (at_parent) AS ds_max_s,
           max(ts) FILTER (at_parent AND old_ds IN names AND ts < end_ts)
           - min(ts) FILTER (NOT at_parent AND new_ds IN names AND ts > start_ts) AS key_min_s,
           max(end_ts) FILTER (at_parent) - max(start_ts) FILTER (NOT at_parent) AS key_max_s
    FROM marked GROUP BY ALL
)
SELECT timed.*, CASE WHEN ds_max_s < ttl_ds OR key_max_s < ttl_dnskey THEN 'too_short'
                     WHEN ds_max_s + key_max_s IS NULL THEN 'unfinished'
                     WHEN ds_min_s >= ttl_ds AND key_min_s >= ttl_dnskey THEN 'enough' ELSE 'unproven' END AS verdict
FROM timed JOIN settings USING (zone_id)
