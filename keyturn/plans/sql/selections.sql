-- uses: accepted_commands
-- The measurements that each command is about.
SELECT c.command_id, c.task, m.*
FROM accepted_commands c JOIN measurements m USING (zone_id)
WHERE if(goal IN ('trustchain', 'groundtruth'), monitoring_goal = 'trustchain',
         monitoring_goal = goal AND query_type = record_type)
