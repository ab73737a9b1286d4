"""Structured Streaming versions of the batch layers.

Every ``start_*`` function returns a running query that checkpoints to ``progress_folder``. By default it
processes all available data and stops, which suits scheduled runs; with a trigger interval in ``every``,
such as ``"1 minute"``, it keeps running. All writes are idempotent, so replaying a micro-batch after a
failure has no effect. No watermarks are used, so late data is never dropped.
"""
