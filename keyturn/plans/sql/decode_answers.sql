-- uses: responses, sound_answers
SELECT msm_id, prb_id, ts, dst_addr, a.pos, owner, rr_type, ttl, flags, protocol, algorithm, public_key, key_tag
FROM responses JOIN sound_answers a USING (abuf)
