"""Structured Streaming jobs.

Each ``start_*`` function stores its checkpoint and results under one output directory. Writes are
idempotent, so replaying a batch is safe. A job restarted on the same directory resumes from its
checkpoint. With ``trigger_interval=None`` it processes all available input and stops; with an
interval such as ``"1 minute"`` it keeps running.
"""
