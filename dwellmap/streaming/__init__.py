"""Structured Streaming jobs that incrementally update stored tables as log files arrive.

Records can arrive days late, and some timestamps are off by years. A watermark would drop records,
and without one Spark's state store would grow unbounded. These streams therefore keep no state on
the executors: each micro-batch appends its changes to partitioned tables. A batch that needs
existing rows reads only the affected partitions and filters them to its keys before any shuffle.
Results do not depend on arrival order, batch size or restarts.

Each ``start_*`` function takes streams of raw lines and a sink, and returns the running query.
"""
