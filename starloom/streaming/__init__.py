"""Structured Streaming jobs. None uses a watermark, so late data is never dropped.

Each function starts a query and returns it. With a trigger interval, such as ``"1 minute"``, the query runs
in the background until stopped; without one, the call blocks until all available data is processed.
Restarting a query with the same folders resumes from its checkpoint.
"""
