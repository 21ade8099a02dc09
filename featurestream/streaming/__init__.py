"""Structured Streaming jobs: the live feature job, ingest, dimension and monitor folds."""
