-- uses: sightings
WITH sets AS (
    SELECT zone_id, query_type, target, bucket, list_sort(list(DISTINCT key_name)) AS key_set
    FROM sightings WHERE monitoring_goal = 'pubdelay' GROUP BY ALL
), runs AS (
    SELECT zone_id, query_type, target, key_set, min(bucket) AS first_bucket, max(bucket) AS last_bucket,
           count(*) AS buckets
    FROM (
        SELECT *, row_number() OVER (PARTITION BY zone_id, query_type, target ORDER BY bucket)
                - row_number() OVER (PARTITION BY zone_id, query_type, target, key_set ORDER BY bucket) AS run
        FROM sets
    )
    GROUP BY zone_id, query_type, target, key_set, run
), phases AS (
    SELECT *, row_number() OVER in_time AS phase, coalesce(lag(key_set) OVER in_time, key_set) AS earlier
    FROM runs WINDOW in_time AS (PARTITION BY zone_id, query_type, target ORDER BY first_bucket)
)
SELECT zone_id, query_type, target, phase::INT AS phase, first_bucket, last_bucket, buckets, key_set,
       [k FOR k IN key_set IF NOT list_contains(earlier, k)] AS added,
       [k FOR k IN earlier IF NOT list_contains(key_set, k)] AS removed
FROM phases
