-- uses: command_ranges, selections, requested_rows
SELECT *, (SELECT count(*) FROM selections WHERE command_id = c.command_id) AS selected,
       (SELECT count(*) FROM requested_rows WHERE view_id = c.command_id) AS observations,
       (SELECT count(DISTINCT vp) FROM requested_rows WHERE view_id = c.command_id) AS vps
FROM command_ranges c
