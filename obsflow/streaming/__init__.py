"""Structured Streaming jobs built from the batch operators.

Every job takes a streaming DataFrame of the raw envelope (from
``obsflow.sources.raw_stream``), output locations and a checkpoint location,
and returns the started ``StreamingQuery``.  Offsets and state live in the
checkpoint, one per sink; restarting with the same checkpoint resumes.
"""

LIVE_TRIGGER = {"processingTime": "20 seconds"}
CATCH_UP = {"availableNow": True}
