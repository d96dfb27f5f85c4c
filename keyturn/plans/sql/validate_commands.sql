WITH dated AS (
    SELECT *, if(goal = 'groundtruth', goal, verb) AS task,
           [if(strftime(try_strptime(d, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:%M') = d AND d BETWEEN '0001' AND ':',
               epoch(try_strptime(d, '%Y-%m-%d %H:%M'))::BIGINT, NULL)
            FOR d IN [start_date, stop_date]] AS times
    FROM monitor_commands
), judged AS (
    SELECT *, times[1] AS start_ts, times[2] AS stop_ts,
           CASE WHEN zone_id NOT IN (SELECT zone_id FROM zones) THEN 'unknown_zone'
                WHEN coalesce(goal, '') NOT IN ('pubdelay', 'propdelay', 'trustchain', 'groundtruth') THEN 'bad_goal'
                WHEN goal LIKE '%delay' AND coalesce(record_type, '') NOT IN ('dnskey', 'ds') THEN 'bad_record'
                WHEN goal <> 'groundtruth' AND coalesce(verb, '') NOT IN ('start', 'stop', 'status') THEN 'bad_verb'
                WHEN list_count(times) < list_count([start_date, stop_date]) THEN 'bad_date'
                WHEN task = 'start' AND times[1] < issued_ts THEN 'past_start'
                WHEN task = 'start' AND times[2] < coalesce(times[1], issued_ts + 60) THEN 'stop_before_start'
                ELSE 'ok' END AS verdict
    FROM dated
)
SELECT command_id, zone_id, verdict, if(verdict = 'ok', task, NULL) AS task, start_ts, stop_ts FROM judged
