"""Structured Streaming building blocks: run-to-completion triggers, sinks, upserts."""
