"""Structured Streaming jobs over line streams.

Sources are any streaming DataFrame with ``received_at`` and ``value`` (a TCP line
feeder, arriving files, a stored table replayed as files).  Sinks are exactly-once:
``foreachBatch`` handlers write a new folder for each attempt at a micro-batch, readers take
the last attempt, and checkpoints carry offsets and state across restarts.
"""
