"""Structured Streaming jobs: continuous ingest, statistics, pairing and alerts.

Every job reads a folder of files (or a broker, by format option) with
`readStream`, keeps its state in the checkpoint folder it is given, and writes
to an exactly-once sink: the file sink, or `foreachBatch` writes keyed by the
batch id so that a replayed batch overwrites rather than duplicates.
"""
