-- uses: stream_ingest, offered_results=downloaded_results
SELECT * FROM stream_ingest
