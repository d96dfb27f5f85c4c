-- uses: validate_commands
SELECT * FROM monitor_commands JOIN validate_commands USING (command_id, zone_id) WHERE verdict = 'ok'
