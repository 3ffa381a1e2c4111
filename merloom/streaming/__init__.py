"""Structured Streaming jobs. Each updates a store with exactly-once semantics across restarts.

Open a store and create a stream with ``merloom.sources.tables.stream_table``. Start the query with
the store's ``follow_*`` function, or ``runner.follow`` if it has none. The store can be read at any
time.
"""
