"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark: late rows are always processed, and duplicates are counted once. Results are independent
of batching, arrival order and restarts. Each job returns a writer; the caller sets a trigger and starts it.
"""
