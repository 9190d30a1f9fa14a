"""Structured Streaming jobs: continuous extract ingestion and running model totals."""
