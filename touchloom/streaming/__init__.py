"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a directory for its checkpoint and tables, and returns a
:class:`~touchloom.streaming.job.StreamJob`. No job sets a watermark: late events are never dropped,
and results do not depend on micro-batch boundaries.
"""
