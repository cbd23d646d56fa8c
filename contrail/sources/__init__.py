"""Decoders for landed responses, queue messages and archives, and table sinks."""
