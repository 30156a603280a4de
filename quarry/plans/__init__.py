"""Jobs of the four workloads, bound to named input tables.

Every query function takes ``(spark, data_dir)`` where ``data_dir`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame.
"""
