"""Streaming jobs: incremental ingestion of raw export lines."""
