-- uses: trust_chain, store=enlarged_store, analysed_rows=rows_without_noise
SELECT * FROM trust_chain
