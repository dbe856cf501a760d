"""obsflow: weather-observation telemetry on Spark.

Decode raw station messages, validate and label readings, summarise them in
event-time windows, store the summaries as a revision log and serve "latest"
and "history" views.  The same DataFrame operators run on batch tables and on
Structured Streaming sources.
"""

__all__ = ["schemas", "session"]
