"""Structured Streaming jobs whose results are independent of arrival order and micro-batch size.

A ``start_*_query`` function writes a stream to an output directory and returns the running query. A
``stream_*`` function runs that query on a data directory, processes all available data, and returns the result.
When called again with the same output directory, both resume from the last checkpoint.
"""
