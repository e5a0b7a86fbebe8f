"""Structured Streaming jobs over the topic stream: landing, decoding, newest games and ingest counts."""
