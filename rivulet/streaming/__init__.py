"""Structured Streaming jobs: replaying tables as streams, sinks, upserts and keyed state."""
