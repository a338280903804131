"""Structured Streaming jobs over trace files landing in a folder, and the
keyed changelog table they keep current."""
