"""Structured Streaming jobs.

Each job is a class that owns its sinks and has a ``start(stream, checkpoint_config)`` method. Its
module ends with a named query that takes ``(spark, data_dir)``, replays a table from that directory
through the job, restarting before every micro-batch, and returns the contents of the sink.
"""
