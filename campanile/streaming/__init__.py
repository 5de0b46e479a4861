"""Structured Streaming jobs: topic sources, stateful repeat filtering, table sinks."""
