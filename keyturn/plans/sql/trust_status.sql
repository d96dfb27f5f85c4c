-- uses: trust_chain, store=enlarged_store
SELECT * FROM trust_chain
