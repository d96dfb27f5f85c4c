-- uses: responses, registered, sound_messages, sound_answers
-- Every observation of every delivery, with the message and the arrival time it came with.
SELECT zone_id, msm_id, monitoring_goal, query_type, target, r.ts, vp, if(rr_type = 48, algorithm, NULL) AS algorithm,
       protocol, flags, key_tag, NULL::VARCHAR AS return_code, abuf, stored_timestamp
FROM responses r JOIN registered USING (msm_id) JOIN sound_answers USING (abuf)
WHERE vp IS NOT NULL AND monitoring_goal IN ('pubdelay', 'propdelay') AND rr_type IN (43, 48) AND owner = zone_name
UNION ALL
SELECT zone_id, msm_id, monitoring_goal, query_type, target, r.ts, vp, NULL, NULL, NULL, NULL, return_code, abuf,
       stored_timestamp
FROM responses r JOIN registered USING (msm_id) JOIN sound_messages USING (abuf)
WHERE vp IS NOT NULL AND monitoring_goal = 'trustchain'
