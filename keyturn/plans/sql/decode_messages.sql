-- uses: responses, sound_messages
SELECT msm_id, prb_id, ts, dst_addr, size_bytes IS NOT NULL AS well_formed, return_code, truncated, answers, size_bytes
FROM responses LEFT JOIN sound_messages USING (abuf)
WHERE abuf IS NOT NULL
