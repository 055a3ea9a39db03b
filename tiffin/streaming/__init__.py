"""Structured Streaming jobs over landing folders of order loads and deliveries.

Each job reads new files from a landing folder, keeps its progress and
state in a checkpoint folder, and writes to an exactly-once sink, so a stop
and restart neither loses nor repeats rows.
"""
