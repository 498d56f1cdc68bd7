"""Substring deduplication using a sparse suffix array built by a distributed merge sort."""
