-- uses: accepted_rows
SELECT *, floor(ts / width)::BIGINT * width AS bucket FROM accepted_rows
