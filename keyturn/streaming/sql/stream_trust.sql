-- uses: trust_chain, store=ingested_store, bucketed_rows=epoch_bucketed_rows
SELECT * FROM trust_chain
