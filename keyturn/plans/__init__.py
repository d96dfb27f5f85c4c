"""Batch jobs. Each is called as ``job(spark, data_dir, work_dir=...)``; see ``keyturn.workspace.Workspace``.

Jobs finish any writes before returning. Jobs that accept ``**options`` can be filtered by ``zone_id`` and by
``start_ts`` and ``stop_ts``, which are inclusive bounds in epoch seconds.

``sql`` provides independent reference implementations that the tests compare the job outputs against.
"""
