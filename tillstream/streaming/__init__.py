"""Structured Streaming jobs.

A ``start_*`` function takes a topic, ``StreamSettings`` and sinks, and returns the running query.
Functions that take ``(spark, data_dir)`` replay stored tables through a job and return its output.
"""
