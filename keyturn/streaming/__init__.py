"""Structured Streaming jobs. Each is called as ``job(spark, data_dir, feed=..., work_dir=...)``.

Results can arrive half a day late and must not be dropped, so jobs use a watermark only if their feed sets a horizon.
State for each vantage point is kept in Spark's state store, which emits only the rows that a micro-batch updates.
These updates are merged into partitioned tables, and each batch reads and writes only the affected partitions. Writes
are idempotent and keyed by batch ID, so restarting a job in the same ``work_dir`` neither loses nor duplicates rows.
"""
