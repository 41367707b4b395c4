"""Structured Streaming jobs that update tables incrementally.

Restatements arrive years late, so these streams use no watermarks and never drop late data. Each
``start_*`` function returns the running query. By default it processes the available data and
stops; with an ``interval`` it keeps running on a processing-time trigger.
"""
