"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter`` with its sink and checkpoint configured. The
caller sets the trigger and starts the query. Restarting from the same checkpoint neither loses nor duplicates data.
"""
