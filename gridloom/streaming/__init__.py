"""Structured Streaming jobs that keep tables up to date from live feeds.

The latest messages are kept as a streaming aggregation in Spark's state store. There is no
watermark, because revisions must be applied however late they arrive. In update mode, a micro-batch
emits only the keys it touched, and only those rows are written to a ``ChangeLog``. Totals across
series are recomputed for the affected days or weeks, which removes superseded values; a total with
no remaining rows is retracted.

Writes are idempotent: a micro-batch replayed after a restart overwrites its own rows.

The ``track_*`` functions accept any streaming DataFrames and return an unstarted ``LiveTable``. The
``stream_*`` jobs replay the archived tables through them and return the final table.
"""
