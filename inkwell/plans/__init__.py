"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` where
``data_dir`` holds the raw tables as ``<name>.parquet``, and returns a
DataFrame.  Jobs that publish files write them under ``inkwell.session.work_dir``.
"""
