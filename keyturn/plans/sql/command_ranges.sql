-- uses: accepted_commands
SELECT command_id, zone_id, goal,
       if(start_ts IS NULL, issued_ts - 8400, start_ts) AS from_ts,
       if(start_ts IS NULL OR stop_ts IS NULL, issued_ts, stop_ts) AS to_ts
FROM accepted_commands WHERE task IN ('status', 'groundtruth')
