"""Structured Streaming queries and utilities for replaying stored tables as streams."""
