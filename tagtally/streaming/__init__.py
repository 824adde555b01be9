"""Structured Streaming: item ingest as rows arrive, and running keyword counts."""
