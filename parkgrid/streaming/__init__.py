"""Structured Streaming versions of the windowed analyses and the ingest.

Functions named ``*_stream`` turn a streaming DataFrame into another; the
``start_*`` functions attach a sink and a checkpoint and start the query.
Every sink is idempotent per micro-batch (the file sink's own log, or a
folder per batch id that a replayed batch overwrites), so a query stopped at
any point and restarted from its checkpoint neither loses nor repeats output.
"""
