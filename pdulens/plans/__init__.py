"""Named jobs: each takes (spark, data_dir) and returns the result DataFrame.

`data_dir` is a folder holding the tables as ``<name>.parquet``.  The jobs are
thin compositions of the operators; jobs that also write tables or run streams
take an output folder under the shared checkpoint root.
"""
