-- uses: states
SELECT utc_day, target, count(DISTINCT zone_id) AS zone_count, count(DISTINCT vp) AS vps,
       count(*) FILTER (state = 'secure') AS secure, count(*) FILTER (state = 'insecure') AS insecure,
       count(*) FILTER (state = 'bogus') AS bogus, count(*) FILTER (state = 'inconsistent') AS inconsistent,
       bogus / nullif(secure + insecure + bogus, 0) * 100 AS bogus_share
FROM (
    SELECT zone_id, vp, state, unnest([day, day, 'all', 'all']) AS utc_day,
           unnest([target, 'all', target, 'all']) AS target
    FROM (SELECT *, strftime(make_timestamp(bucket * 1000000), '%Y-%m-%d') AS day FROM states)
)
GROUP BY utc_day, target
