"""Named queries, each of which runs one job or report on a data directory and returns the result.

A data directory holds the input tables as ``<table>.parquet`` and is never modified. Queries that
write output use a new subdirectory of the session's checkpoint directory, and return the data read
back from it.
"""
