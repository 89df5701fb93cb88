"""Structured Streaming jobs: trip ingest, latest-wins upsert, hourly counts and fixture ingest."""
