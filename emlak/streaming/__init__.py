"""Structured Streaming jobs: cleaning, counts, export ingestion, quoting and metrics kept current."""
