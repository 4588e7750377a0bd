"""Structured Streaming jobs: incremental bronze landing, stateful dedupe and change-feed upserts."""
