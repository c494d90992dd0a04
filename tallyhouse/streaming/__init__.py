"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job is a function ``job(streams, store, interval=None)`` that starts a query. ``streams``
maps table names to streaming DataFrames, and the store supplies the static tables.
"""

from tallyhouse.streaming.increments import open_inbox

__all__ = ["open_inbox"]
