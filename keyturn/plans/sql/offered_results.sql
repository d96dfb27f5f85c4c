-- The raw results that are decoded.
SELECT * FROM raw_results
