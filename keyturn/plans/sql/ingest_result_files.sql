-- uses: ingest_results, offered_results=downloaded_results
SELECT * FROM ingest_results
