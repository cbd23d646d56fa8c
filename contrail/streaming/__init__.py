"""Structured Streaming jobs over landed message and response folders.

Streams read landed files (one folder per table) and are driven by a
trigger: ``availableNow`` processes everything landed so far and stops,
which suits scheduled runs; ``processingTime`` keeps the stream running.
Every job keeps a checkpoint so a restart neither loses nor repeats input.
"""
