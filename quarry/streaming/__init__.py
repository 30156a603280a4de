"""Structured Streaming jobs for the incremental workloads."""
