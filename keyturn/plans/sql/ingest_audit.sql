-- uses: responses, registered, sound_messages, delivered_observations
SELECT msm_id, outcome, count(*) AS responses, count(DISTINCT prb_id) AS probe_count
FROM (
    SELECT msm_id, prb_id,
           CASE WHEN msm_id NOT IN (SELECT msm_id FROM registered) THEN 'unregistered'
                WHEN abuf IS NULL THEN 'no_message'
                WHEN abuf NOT IN (SELECT abuf FROM sound_messages) THEN 'malformed'
                WHEN dst_addr IS NULL THEN 'no_address'
                WHEN EXISTS (FROM delivered_observations o WHERE o.msm_id = r.msm_id AND o.abuf = r.abuf) THEN 'used'
                ELSE 'no_record' END AS outcome
    FROM responses r
)
GROUP BY ALL
