"""Streaming jobs: exactly-once roll-ups and version merges over arriving files."""
