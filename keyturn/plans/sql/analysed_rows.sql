-- uses: accepted_rows
-- The rows that a report covers.
SELECT * FROM accepted_rows
