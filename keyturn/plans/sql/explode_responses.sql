-- uses: responses
SELECT msm_id, prb_id, ts, pos, dst_addr, vp, error, rt, abuf IS NOT NULL AS answered FROM responses
