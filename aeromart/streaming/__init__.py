"""Incremental Structured Streaming jobs designed to run on a schedule.

Each run processes the data that has arrived since the previous run and then returns. A job checkpoints its
progress in the given folder, and its result is unaffected by restarts or micro-batch boundaries.
"""
