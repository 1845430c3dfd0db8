"""Structured Streaming jobs that update audit findings incrementally as exports arrive.

Each job module defines a :class:`~afterdesk.streaming.monitor.StreamingMonitor`, which consumes an
inbox folder, and a ``stream_*`` job, which replays a data folder's stored exports through it.
"""
