"""Named jobs: each takes ``(spark, data_dir)`` and returns the job's DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``.
"""
