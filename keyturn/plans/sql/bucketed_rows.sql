-- uses: analysed_rows
SELECT * EXCLUDE (origin), origin + (ts - origin) // width * width AS bucket
FROM (
    SELECT *, floor(min(ts) OVER analysis / 86400)::BIGINT * 86400 AS origin
    FROM analysed_rows
    WINDOW analysis AS (PARTITION BY view_id, zone_id, monitoring_goal, if(key_class IS NULL, '', query_type))
)
