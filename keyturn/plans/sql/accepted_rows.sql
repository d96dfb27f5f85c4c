-- uses: registered_rows
SELECT * FROM registered_rows ANTI JOIN excluded_vps USING (zone_id, vp)
