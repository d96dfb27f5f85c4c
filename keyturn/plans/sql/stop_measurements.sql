-- uses: selections
SELECT * REPLACE (running AND outcome <> 'stopped' AS running)
FROM (
    SELECT *,
           CASE WHEN msm_id IN (SELECT msm_id FROM selections JOIN platform_replies USING (command_id, msm_id)
                                WHERE task = 'stop' AND running AND ok) THEN 'stopped'
                WHEN msm_id IN (SELECT msm_id FROM selections WHERE task = 'stop' AND running) THEN 'failed'
                ELSE 'untouched' END AS outcome
    FROM measurements
)
