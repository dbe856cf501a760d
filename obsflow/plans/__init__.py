"""Ready-to-run jobs over a folder of telemetry tables.

Each function takes a session and the folder holding the Parquet tables
(``raw_messages``, ``stations``, ``fetch_responses``, ``stream_aggregates``)
and returns the job's result as a DataFrame.  Batch jobs are lazy; streaming
jobs run their stream to completion first and return what they stored.
"""
